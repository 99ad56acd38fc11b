"""Readers for files from upstream systems: JSON exports and streaming input directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.sources.schemas import SCHEMAS


def read_json_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read JSON Lines files using the table's schema.

    The extra column ``unreadable`` holds the raw text of records that do not match the schema.
    """
    reader = spark.read.schema(f"{SCHEMAS[table]}, unreadable string")
    return reader.json(path, mode="PERMISSIVE", columnNameOfCorruptRecord="unreadable")


def read_inbox(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files arriving in ``path`` or its subdirectories, using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).format(file_format)
    return reader.options(recursiveFileLookup="true", **options).load(path)
