import gzip
from datetime import UTC, datetime

import pytest

from reelfactor.llm import queries, sql
from reelfactor.llm.warc_reader import list_archives, read_warc, with_originals
from reelfactor.llm.warc_records import format_record
from reelfactor.llm.warc_writer import write_warc
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    table,
)
from tests.llm.statements import run_statement

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(record_id, block, gzip_level):
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 97), (0, 97), (0, 10**6)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, gzip_level, split_bytes):
    # Synthetic payloads that embed whole archives. Level 0 leaves the inner gzip members readable.
    embedded = resource("decoy", b"fake", gzip_level) * 6
    blocks = [
        b"",
        embedded,
        b"WARC/1.1\r\n",
        b"x" * 700 + embedded[:-4],
        b"\x1f\x8b\x08" * 9,
        embedded,
    ]
    records = [
        resource(record_id, block, gzip_level) for record_id, block in enumerate(blocks)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(records))
    rows = collect_sorted_by_id(
        read_warc(list_archives(spark, str(tmp_path)), split_bytes), "offset"
    )
    assert [(row["record_id"], row["payload"], row["error"]) for row in rows] == [
        (str(record_id), block, None) for record_id, block in enumerate(blocks)
    ]


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    # Archives that are deliberately corrupted for this test.
    uncompressed, compressed = (resource(1, b"data" * 50, level) for level in (None, 6))
    files = {
        "cut.warc": uncompressed + uncompressed[:-9],
        "cut.warc.gz": compressed + compressed[:-9],
        "junk.warc": uncompressed + b"this is not a record" + uncompressed,
        "one-member.warc.gz": compressed + gzip.compress(uncompressed * 2),
    }
    for name, data in (files | {"empty.warc": b""}).items():
        (tmp_path / name).write_bytes(data)
    archives = list_archives(spark, str(tmp_path))
    rows = collect_sorted_by_id(read_warc(archives.union(archives), 150), "offset")
    assert len(rows) == 2 * len(files)
    for name in files:
        valid_row, corrupt_row = (row for row in rows if row["path"].endswith(name))
        assert valid_row["error"] is None and corrupt_row["error"]
        assert corrupt_row["offset"] == len(
            compressed if name.endswith("gz") else uncompressed
        )


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_pages_round_trip_unchanged(spark, tmp_path, gzip_level):
    embedded_record = resource("decoy", b"fake", None).decode()
    pages = [
        *EDGE_CASE_TEXTS[1:],
        embedded_record,
        "\r\n\r\n",
        generate_prose(1, 50_000),
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    archives = write_warc(
        pages_df, str(tmp_path), gzip_level=gzip_level, archive_bytes=1500
    )
    assert archives.count() > 2
    assert {
        row.url: row.payload.decode() for row in read_warc(archives, 100_000).collect()
    } == {f"http://a.test/{page_id}": html for page_id, html in enumerate(pages)}


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, least_bytes
):
    rows = [
        (None, "u", "same"),
        (1, None, "same"),
        (2, "a b\r\nX: y", None),
        (3, "u", ""),
    ]
    rows += [(4, "u", "own"), (5, "u", "same"), (5, "u", "same")]
    archives = write_warc(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=least_bytes,
        captured=datetime(2024, 2, 3, tzinfo=UTC),
    )
    records = read_warc(archives).selectExpr(
        "*", "bigint(fields['page-id']) AS page_id"
    )
    actual = collect_sorted_by_id(
        with_originals(records, "page_id", "payload"), "page_id"
    )
    shared_original = {"page_id": 5, "payload": b"same"}
    empty_original = {"page_id": 3, "payload": b""}
    originals = [
        shared_original,
        shared_original,
        None if least_bytes else empty_original,
        None,
        None,
        None,
        None,
    ]
    assert [row["original"] for row in actual] == originals
    assert [row["record_type"] == "revisit" for row in actual] == list(
        map(bool, originals)
    )
    assert [row["url"] for row in actual[1:3]] == ["about:blank", "a%20b%0D%0AX:%20y"]
    assert {dict(row["fields"])["warc-date"] for row in actual} == {
        "2024-02-03T00:00:00Z"
    }


def test_report_matches_reference_sql(spark, supplied):
    expected = run_statement(sql.load_sql("archived_payloads"), supplied("sf0.01"))
    assert_same_rows(
        queries.warc_round_trip(spark, supplied("sf0.01")).toArrow(), expected
    )
