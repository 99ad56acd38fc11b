"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfactor.functions import named_columns


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path that all executors can access."""
    return f"{_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so that it survives executor loss."""
    _checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, *named_columns(**aggregates))),
        observation.get,
    )


def split_by(frame: DataFrame, column: str) -> dict[Any, DataFrame]:
    """Return one DataFrame per value of a low-cardinality column, ordered by value.

    The data is written partitioned by ``column``, so each DataFrame scans only its own partition.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, column)
    frame.write.partitionBy(column).parquet(path)
    partitioned = spark.read.schema(frame.schema).parquet(path)
    values = sorted(
        value for (value,) in partitioned.select(column).distinct().collect()
    )
    return {value: partitioned.where(partitioned[column] == value) for value in values}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a loss history, via Arrow so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelfactor-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
