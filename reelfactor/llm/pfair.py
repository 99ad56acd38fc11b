"""Earliest-deadline-first scheduling of weighted sources, computed in parallel over slot ranges.

A range depends on earlier ranges only through the blocks pending at its start, at most one per
source. The first pass schedules each range from an empty queue. Pending blocks would have filled
its idle slots and displaced blocks with later deadlines, so the actual queue at its end can be
derived without rescheduling. The second pass schedules each range from its actual initial queue.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelfactor.scratch import create_local_dataframe
from reelfactor.tasks import deal_out, parallelism

# (deadline, source, block number). Tuple order is also the priority order in the queue.
_Block = tuple[int, int, int]

# Initializing a range costs one step per source, so amortize it over several slots per source.
_SLOTS_PER_SOURCE = 8
_BATCH_ROWS = 2**14


def pfair_period(weights: Mapping[int, int]) -> dict[int, list[int]]:
    """Return each source's slots in one period, breaking deadline ties by source number."""
    slots: dict[int, list[int]] = {source: [] for source in weights}
    for source, _, slot in _schedule_slots(weights, 0, sum(weights.values()), []):
        slots[source].append(slot)
    return slots


def pfair_slots(
    spark: SparkSession, weights: Mapping[int, int], n_slots: int
) -> DataFrame:
    """Return the ``source`` and ``block`` assigned to each ``slot`` below ``n_slots``.

    The schedule matches :func:`pfair_period`. Only the queue state at range boundaries is collected
    to the driver.
    """
    range_size = max(
        -(-n_slots // parallelism(spark)), _SLOTS_PER_SOURCE * len(weights), 1
    )
    starts = range(0, max(n_slots, 1), range_size)

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        period = sum(weights.values())
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = starts[row["number"]]
            queue = [
                _active_block(source, weights[source], period, start)
                for source in row["waiting"]
            ]
            assignments = _schedule_slots(
                weights, start, min(start + range_size, n_slots), queue
            )
            while chunk := list(islice(assignments, _BATCH_ROWS)):
                columns = [
                    pa.array(column, pa.int64()) for column in zip(*chunk, strict=True)
                ]
                yield pa.record_batch(columns, ["source", "block", "slot"])

    pending_by_range = enumerate(_pending_sources(spark, weights, starts))
    ranges = create_local_dataframe(
        spark, pending_by_range, "number int, waiting array<long>"
    )
    partitioned = deal_out(ranges, "number", len(starts))
    return partitioned.mapInArrow(schedule_ranges, "source long, block long, slot long")


def deadline(block: int, weight: int, period: int) -> int:
    return -(-(block + 1) * period // weight)


def _active_block(source: int, weight: int, period: int, slot: int) -> _Block:
    """Return the source's only block that can be released before ``slot`` and be due after it."""
    block = slot * weight // period
    return deadline(block, weight, period), source, block


def _schedule_slots(
    weights: Mapping[int, int], start: int, stop: int, queue: list[_Block]
) -> Iterator[tuple[int, int, int]]:
    """Yield (source, block, slot) for each non-idle slot, leaving pending blocks in ``queue``."""
    period = sum(weights.values())
    first_blocks = (
        (source, -(-start * weight // period)) for source, weight in weights.items()
    )
    release_heap = sorted(
        (block * period // weights[source], source, block)
        for source, block in first_blocks
    )
    heapq.heapify(queue)
    for slot in range(start, stop):
        while release_heap[0][0] <= slot:
            _, source, block = release_heap[0]
            heapq.heapreplace(
                release_heap,
                ((block + 1) * period // weights[source], source, block + 1),
            )
            heapq.heappush(
                queue, (deadline(block, weights[source], period), source, block)
            )
        if queue:
            _, source, block = heapq.heappop(queue)
            yield source, block, slot


def _pending_sources(
    spark: SparkSession, weights: Mapping[int, int], starts: range
) -> Iterator[list[int]]:
    """For each range start, yield the sources with a previously released, unscheduled block."""
    period = sum(weights.values())

    def simulate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            stop, n_idle, early_sources, queue = (
                start + starts.step,
                starts.step,
                [],
                [],
            )
            for source, block, _ in _schedule_slots(weights, start, stop, queue):
                n_idle -= 1
                if deadline(block, weights[source], period) > stop:
                    early_sources.append(source)
            queued_sources = [source for _, source, _ in queue]
            source_arrays = (
                pa.array([sources], pa.list_(pa.int64()))
                for sources in (early_sources, queued_sources)
            )
            yield pa.record_batch(
                [[start], [n_idle], *source_arrays], ["start", "idle", "early", "left"]
            )

    def get_active_blocks(sources: list[int], slot: int) -> list[_Block]:
        return [
            _active_block(source, weights[source], period, slot) for source in sources
        ]

    simulated = spark.range(
        0, starts[-1], starts.step, max(len(starts) - 1, 1)
    ).mapInArrow(
        simulate_ranges, "start long, idle long, early array<long>, left array<long>"
    )
    results_by_start = {start: result for start, *result in simulated.collect()}
    pending: list[_Block] = []
    yield []
    for start, stop in pairwise(starts):
        n_idle, early_sources, queued_sources = results_by_start.pop(start)
        displaced = heapq.nlargest(
            len(pending) - n_idle, pending + get_active_blocks(early_sources, stop)
        )
        pending = displaced + get_active_blocks(queued_sources, stop)
        yield [source for _, source, _ in pending]
