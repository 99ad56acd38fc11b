"""Exactly-once processing of a stream as numbered batches.

Structured Streaming first writes new rows to a Parquet landing directory under the next batch ID.
Its checkpoint and file sink guarantee that each row is written exactly once. The batch's changes
are then committed to the store atomically with the batch counter. If a run is interrupted at any
point, the next run resumes the uncommitted batch under the same ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.sources.folders import Folder
from reelfactor.sources.store import Change, MetadataEntry, Store

BatchHandler = Callable[[DataFrame, int], list[Change]]


def run_batch(
    store: Store, name: str, stream_df: DataFrame, handler: BatchHandler | None = None
) -> DataFrame:
    """Write new rows to the landing directory and commit ``handler(batch_df, batch_id)``.

    Returns all rows ingested so far for the stream ``name``, with their ``batch_id``.
    """
    progress_key = f"{name}_batches"
    stream_dir = f"{store.root}/streams/{name}"
    batch_id = store.note(progress_key, 0)
    tagged_df = stream_df.withColumn("batch_id", F.expr(f"{batch_id}L"))
    (
        tagged_df.writeStream.format("parquet")
        .partitionBy("batch_id")
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{stream_dir}/landed")
        .awaitTermination()
    )
    landing_df = store.spark.read.schema(tagged_df.schema).parquet(
        f"{stream_dir}/landed"
    )
    if f"batch_id={batch_id}" in Folder(store.spark, f"{stream_dir}/landed"):
        batch_df = landing_df.filter(f"batch_id = {batch_id}").drop("batch_id")
        changes = handler(batch_df, batch_id) if handler else []
        store.commit(
            f"{name} batch {batch_id}",
            *changes,
            MetadataEntry(progress_key, batch_id + 1),
        )
    return landing_df
