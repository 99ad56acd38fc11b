"""Apply Arrow UDFs to a column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelfactor.llm.arrays import lengths_to_offsets, chunk_ranges

Tool = TypeVar("Tool")

_CHUNK_SIZE = 2**21
# Fixed per-row overhead, so that chunks of very short rows are also bounded.
_ROW_SIZE = 256
_MAX_BROADCAST_BYTES = 64 * 2**20
# The JVM and Python each hold several copies of a batch, all of them off-heap.
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return slices of about ``chunk_size`` bytes or list elements; larger values get their own."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy() + _ROW_SIZE
    return (
        slice(start, stop)
        for start, stop in chunk_ranges(lengths_to_offsets(sizes), chunk_size)
    )


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    expr: str,
    return_type: str,
    chunk_size: int = _CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to a string or array expression in chunks, never splitting a single value.

    Also sets the session's Arrow batch size limit if it is not already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_CONFIG_KEY, None) is None:
        conf.set(_BATCH_CONFIG_KEY, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                yield func(batch[chunk])
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst evaluating it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.expr(expr))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` once per Python worker.

    Workers reuse broadcast values across tasks, so a tokenizer stored in one keeps its caches.
    """
    serialized = cloudpickle.dumps((factory, args))
    if len(serialized) > _MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(serialized)} bytes is too large to send to every worker"
        )
    broadcast = spark.sparkContext.broadcast({"recipe": serialized})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            worker_factory, worker_args = cloudpickle.loads(cache["recipe"])
            cache["tool"] = worker_factory(*worker_args)
        return cache["tool"]

    return get_or_create
