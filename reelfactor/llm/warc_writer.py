"""Write web pages to WARC files, deduplicating identical payloads."""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions import named_columns
from reelfactor.llm.columns import sanitize_text
from reelfactor.llm.files import attempt_file_name, create_file
from reelfactor.llm.warc_records import format_record
from reelfactor.llm.workers import chunk_slices
from reelfactor.operators.lookup import Lookup

ARCHIVE_BYTES = 2**30
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_LISTING_SCHEMA = "path string, size long, records long"
_CHUNK_SIZE = 2**22


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the archive listing.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response record and the rest as revisit records that refer to it. Rows tied
    for the highest ID are all written as responses, and null IDs sort lowest.

    Null HTML becomes an empty payload, a null URL becomes "about:blank", and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no
    archives. Pages are never split across records; the writer rolls over to a new archive after
    the record that reaches ``archive_bytes``. Set ``gzip_level`` to None to disable compression.

    Use :func:`list_written_archives` to locate the archives, as it excludes output of failed tasks.
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = f"binary({sanitize_text('html')})"
    df = pages.select(
        *named_columns(
            page_id="bigint(page_id)", url=sanitize_text("url"), payload=payload
        )
    )
    df = df.selectExpr("*", "unhex(sha1(payload)) AS digest")
    originals_df = (
        df.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*named_columns(original_id="max(page_id)", copies="count(*)"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, gzip_level, **page)
            for batch in batches
            for chunk in chunk_slices(batch["payload"], _CHUNK_SIZE)
            for page in batch[chunk].to_pylist()
        )
        suffix = ".warc" if gzip_level is None else ".warc.gz"
        return _write_archives(records, output_dir, suffix, archive_bytes)

    joined_df = Lookup.of(originals_df, "digest").join(df, "left")
    joined_df.mapInArrow(write_partition, _LISTING_SCHEMA).write.parquet(
        f"{output_dir}/listing"
    )
    return list_written_archives(pages.sparkSession, output_dir)


def list_written_archives(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``path``, ``size`` and ``records`` count of each archive from :func:`write_warc`."""
    return spark.read.schema(_LISTING_SCHEMA).parquet(f"{output_dir}/listing")


def _format_page_record(
    date: str,
    gzip_level: int | None,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    if original_id in (None, page_id):
        return format_record(fields, http_headers + payload, gzip_level)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id, digest),
    }
    return format_record(fields | revisit_fields, http_headers, gzip_level)


def _record_id(date: str, page_id: int | None, digest: bytes) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest.hex()}').urn}>"


def _write_archives(
    records: Iterator[bytes], output_dir: str, suffix: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for first_record in records:
        path = f"{output_dir}/{attempt_file_name('pages', suffix)}"
        size = 0
        count = 0
        with create_file(path) as file:
            for record in chain([first_record], records):
                size, count = size + file.write(record), count + 1
                if size >= target_bytes:
                    break
        yield pa.record_batch({"path": [path], "size": [size], "records": [count]})
