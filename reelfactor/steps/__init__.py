"""Pipeline steps that apply operators to a store, shared by batch and streaming jobs.

A step returns its changes instead of writing them. The caller commits them together with its own
progress metadata, which makes each step atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.sources.store import Append, Store


def build_log_append(store: Store, run_id: str, table: str, df: DataFrame) -> Append:
    """Build an append of ``df`` to a log table, adding the run ID and the next commit version."""
    audit_columns = {"run_id": F.lit(run_id), "version": F.lit(store.version + 1)}
    return Append(table, df.withColumns(audit_columns))
