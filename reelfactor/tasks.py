"""Helpers for partitioning work across tasks and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8
_MAX_WAVES = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a large stage for this session."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal_out(frame: DataFrame, group: str, groups: int) -> DataFrame:
    """Repartition by a group ID below ``groups``. Hash partitioning so few IDs would cause skew."""
    return frame.repartitionById(
        min(groups, _MAX_WAVES * parallelism(frame.sparkSession)), group
    )


def pickle_modules_by_value(*modules: ModuleType) -> None:
    """Serialize these modules' code with each task, so executors do not need them installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
