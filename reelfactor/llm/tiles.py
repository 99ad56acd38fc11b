"""Link similar members of arbitrarily large groups using tasks of bounded size.

Each group is partitioned into blocks, and its most representative member, the pivot, is replicated
to every block. In a group of true duplicates, nearly all members connect to the pivot within their
own block, at a cost linear in the group size. The remaining, unmatched members are then compared
against every block of their group, so no connection is missed. A task skips pairs already known to
be connected, and returns one edge per member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelfactor.llm.arrays import merge_labels, lengths_to_offsets, chunk_ranges
from reelfactor.llm.groups import with_group_totals
from reelfactor.scratch import materialize, materialize_with_metrics
from reelfactor.tasks import parallelism

# Takes a batch's payloads and tile ids, and returns a similarity predicate on row index pairs.
Comparison = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Groups that would fit in a few blocks are still spread over small blocks, up to a maximum count.
_SMALL_BLOCK = 64
_MAX_SMALL_BLOCKS = 32
_MEMBER_COLUMNS = "node, variant"


@dataclass(frozen=True)
class Tiling:
    """Target limits on the number of members and payload bytes per block."""

    rows: int = 512
    size: int = 2**21

    def blocks(self, rows: str, size: str) -> str:
        return f"ceil(greatest({rows} / {self.rows}, {size} / {self.size}))"


def connect_similar(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting the same nodes as all similar in-group pairs.

    ``payloads`` has ``node``, ``payload`` and ``variant``, which distinguishes a node's payloads.
    ``members`` has ``group_id``, ``node``, ``variant``, ``typicality`` and ``size``, the payload
    size in bytes. Both should be materialized.
    """
    groups = with_group_totals(
        members,
        "group_id",
        _MEMBER_COLUMNS,
        n="count(*)",
        total="sum(size)",
        chosen=f"max(struct(typicality, {_MEMBER_COLUMNS}))",
    ).selectExpr("*", "node = chosen.node AND variant = chosen.variant AS is_pivot")
    min_blocks_expr = f"least(n div {_SMALL_BLOCK}, {_MAX_SMALL_BLOCKS})"
    block_expr = f"array(pmod(xxhash64({_MEMBER_COLUMNS}, group_id), blocks))"
    assignments = groups.selectExpr(
        "*", f"greatest({tiling.blocks('n', 'total')}, {min_blocks_expr}) AS blocks"
    ).selectExpr(
        "group_id",
        "node",
        "variant",
        "size",
        "blocks",
        f"explode(if(is_pivot, sequence(0, blocks - 1), {block_expr})) AS block",
        "node AS root",
        "is_pivot AS settled",
        "false AS visiting",
    )
    labeled, metrics = materialize_with_metrics(
        _search_tiles(assignments, payloads, comparison, tiling, across=False),
        strays="count_if(blocks > 1 AND NOT settled)",
    )
    if metrics["strays"]:
        cross_block = _search_tiles(
            _build_cross_block_tiles(labeled, tiling),
            payloads,
            comparison,
            tiling,
            across=True,
        )
        labeled = labeled.union(materialize(cross_block.filter("node <> root")))
    return labeled.filter("node <> root").select("node", "root")


def _build_cross_block_tiles(labeled: DataFrame, tiling: Tiling) -> DataFrame:
    """Bucket each group's unmatched members and build a tile for every (bucket, block) pair."""
    groups = with_group_totals(
        labeled.filter("blocks > 1"),
        "group_id",
        _MEMBER_COLUMNS,
        having="parties > 0",
        parties=tiling.blocks("count_if(NOT settled)", "sum(if(settled, 0, size))"),
    )
    bucket_expr = f"pmod(xxhash64(group_id, {_MEMBER_COLUMNS}, parties), parties)"
    block_tiles_expr = (
        "transform(sequence(0, parties - 1), party -> party * blocks + block)"
    )
    probe_tiles_expr = f"transform(array_remove(sequence(0, blocks - 1), block), b -> {bucket_expr} * blocks + b)"

    def assign_tiles(rows: DataFrame, tiles_expr: str, is_probe: bool) -> DataFrame:
        overrides = {
            "block": f"explode({tiles_expr}) AS block",
            "visiting": f"{is_probe} AS visiting",
        }
        return rows.selectExpr(*(overrides.get(name, name) for name in labeled.columns))

    groups = materialize(groups)
    return assign_tiles(groups, block_tiles_expr, False).union(
        assign_tiles(groups.filter("NOT settled"), probe_tiles_expr, True)
    )


def _search_tiles(
    seats: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    tiling: Tiling,
    across: bool,
) -> DataFrame:
    """Compare the rows within each tile and update their ``root`` and ``settled`` columns."""
    columns = seats.columns

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, tiling.size):
            updates = _connect_within_tiles(batch, comparison, across)
            yield pa.record_batch(
                {name: updates.get(name, batch[name]) for name in columns}
            )

    return (
        seats.join(payloads, ["node", "variant"])
        .selectExpr("*", "xxhash64(group_id, block) AS tile")
        .repartition(parallelism(seats.sparkSession), "tile")
        .sortWithinPartitions("tile", "root")
        .mapInArrow(search_partition, seats.schema.toNullable())
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into batches of whole tiles with about ``size`` payload bytes."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tile_ids = rows["tile"].to_numpy()
        tile_starts = np.flatnonzero(np.append(True, tile_ids[1:] != tile_ids[:-1]))
        byte_offsets = lengths_to_offsets(pc.binary_length(rows["payload"]).to_numpy())[
            tile_starts
        ]
        for start, stop in chunk_ranges(byte_offsets, size):
            yield rows[tile_starts[start] : tile_starts[stop]]
        pending = rows[tile_starts[-1] :]
    if pending is not None:
        yield pending


def _connect_within_tiles(
    rows: pa.RecordBatch, comparison: Comparison, across: bool
) -> dict[str, np.ndarray]:
    """Find connected components in all tiles at once by comparing rows at increasing distances.

    With ``across``, only pairs of a probe row (``visiting``) and a block member are compared.
    """
    tile_ids, roots, is_matched, is_probe = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "root", "settled", "visiting")
    )
    tile_ids = np.cumsum(np.append(0, tile_ids[1:] != tile_ids[:-1]))
    max_distances = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    are_similar = comparison(rows["payload"], tile_ids)

    active = np.flatnonzero(max_distances)
    already_linked = active[roots[active] == roots[active + 1]]
    labels = merge_labels(np.arange(len(tile_ids)), already_linked, already_linked + 1)
    for distance in range(1, max_distances.max() + 1):
        active = active[max_distances[active] >= distance]
        left = active[labels[active] != labels[active + distance]]
        if across:
            left = left[is_probe[left] != is_probe[left + distance]]
        if len(left) and len(left := left[are_similar(left, left + distance)]):
            labels = merge_labels(labels, left, left + distance)
    return {"root": roots[labels], "settled": np.isin(labels, labels[is_matched])}
