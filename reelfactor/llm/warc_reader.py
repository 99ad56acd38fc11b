"""Read WARC files in parallel splits without mistaking payload bytes for a record.

A task that starts mid-file cannot distinguish a real record from one embedded in a page's payload.
Tasks therefore only report candidates, each with the offset at which its successor would start.
The real records are those on the successor chain from offset 0. Pointer jumping finds where that
chain enters each split in O(log n) passes, where n is the number of splits in the largest file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelfactor.llm.files import open_file
from reelfactor.llm.warc_records import CorruptRecordError, Split, sha1_base32
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize, materialize_with_metrics
from reelfactor.tasks import parallelism

SPLIT_BYTES = 2**23
_SPLITS_PER_TASK = 16
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each WARC file in a folder or matching a glob."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return files.selectExpr("path", "length AS size")


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the files listed in ``archives`` (``path``, ``size``) into one row per record.

    ``fields`` holds all header fields, keyed by lowercase name. ``payload`` is the content block
    without its HTTP headers, and ``payload_digest`` is the base32 SHA-1 of the payload as read. A
    corrupt record ends its file's output with a row containing the ``error`` and its ``offset``.
    Empty files and null entries are skipped, and duplicate entries are read once.
    """
    num_splits_expr = f"(size + {split_bytes - 1}) div {split_bytes}"
    files, metrics = materialize_with_metrics(
        archives.select("path", "size")
        .where("path IS NOT NULL AND size > 0")
        .distinct(),
        splits=f"coalesce(sum({num_splits_expr}), 1)",
        longest=f"coalesce(max({num_splits_expr}), 1)",
    )
    num_splits = metrics["splits"]
    spark = archives.sparkSession
    num_partitions = max(
        min(num_splits, parallelism(spark)), num_splits // _SPLITS_PER_TASK
    )

    def to_splits(starts: DataFrame) -> DataFrame:
        stop_expr = (
            f"least(offset - offset % {split_bytes} + {split_bytes}, size) AS stop"
        )
        return (
            starts.where("offset < size")
            .selectExpr("path", "offset", stop_expr)
            .repartition(num_partitions)
        )

    starts = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes})) AS offset"
    )
    candidates = to_splits(starts).mapInArrow(
        _find_candidates, "path string, offset long, successor long, leaves_at long"
    )
    entry_points = _find_chain_entries(files, candidates, metrics["longest"])
    return to_splits(entry_points.join(files, "path")).mapInArrow(
        _follow_chains, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response that each revisit refers to.

    It is null for other record types and when the response is not in ``records``. ``records`` is
    scanned three times, so it should be materialized.
    """
    revisits = records.where("record_type = 'revisit'")
    referenced_ids = Lookup.of(
        revisits.selectExpr("refers_to AS record_id").distinct(), "record_id"
    )
    originals = (
        referenced_ids.join(records.where("record_type = 'response'"), "left_semi")
        .selectExpr(
            "record_id AS refers_to", f"struct({', '.join(columns)}) AS original"
        )
        .dropDuplicates(["refers_to"])
    )
    base_records = records.drop("original")
    joined = Lookup.of(originals, "refers_to").join(base_records, "left")
    original_expr = "if(record_type = 'revisit', original, NULL)"
    return joined.selectExpr(*base_records.columns, f"{original_expr} AS original")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's successor and where its chain exits the split (null if it breaks)."""
    for path, start, stop in _iter_rows(batches):
        with open_file(path) as file:
            candidates = list(Split(file, start, stop).candidates())
        if not candidates:
            continue
        offsets, successors = np.array(candidates, np.int64).T
        next_index = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        tails = np.where(
            offsets[next_index] == successors, next_index, np.arange(len(offsets))
        )
        while not np.array_equal(tails, next_tails := tails[tails]):
            tails = next_tails
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(offsets)),
                "offset": offsets,
                "successor": successors,
                "leaves_at": pa.array(successors[tails], mask=successors[tails] < stop),
            }
        )


def _find_chain_entries(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find the offsets, at most one per split, where the chain from offset 0 enters each split.

    Before pass ``n``, ``reached`` holds the first ``2**n`` entry points of each chain, and ``jumps``
    advances by ``2**n`` entry points. Only candidates where some chain enters a split are used.
    """
    reached = files.selectExpr("path", "0L AS offset")
    num_passes = (max_splits - 1).bit_length()
    if not num_passes:
        return reached
    jumps = materialize(candidates.where("leaves_at IS NOT NULL").drop("successor"))
    targets = jumps.selectExpr("path", "leaves_at AS offset").distinct()
    jumps = materialize(
        jumps.join(targets.union(reached), ["path", "offset"], "left_semi")
    )
    for remaining in reversed(range(num_passes)):
        frontier = jumps.join(reached, ["path", "offset"], "left_semi").select(
            "path", "leaves_at"
        )
        reached = materialize(reached.union(frontier))
        if remaining:
            next_hops = jumps.selectExpr(
                "path", "offset AS leaves_at", "leaves_at AS further"
            )
            two_hops = jumps.join(next_hops, ["path", "leaves_at"])
            jumps = materialize(
                two_hops.selectExpr("path", "offset", "further AS leaves_at")
            )
    return reached


def _follow_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start, stop in _iter_rows(batches):
        for row, size in _read_records(path, start, stop):
            rows.append(row)
            buffered_bytes += size
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_records(path: str, offset: int, stop: int) -> Iterator[tuple[dict, int]]:
    """Yield a row and its approximate byte size for each record from ``offset`` up to ``stop``."""
    with open_file(path) as file:
        split = Split(file, offset, stop)
        while offset < stop:
            try:
                record = split.record(offset)
            except CorruptRecordError as error:
                yield {"path": path, "offset": offset, "error": str(error)}, 0
                return
            fields, payload = record.fields, record.payload
            row = {
                "path": path,
                "offset": offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "fields": fields,
                "payload": payload,
                "payload_digest": sha1_base32(payload),
            }
            yield row, len(payload) + record.end - offset
            offset = record.end


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
