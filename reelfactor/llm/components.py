"""Distributed connected components over an edge list, without collecting it on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.llm.arrays import merge_labels
from reelfactor.llm.groups import with_group_totals
from reelfactor.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components from (``node``, ``root``) edges.

    Returns one (``node``, ``root``) row per non-root node, where ``root`` is the smallest node in
    the component. Each iteration contracts bounded batches of edges into stars, then applies the
    large-star and small-star operations of Kiveris et al. (2014), which converge in a
    polylogarithmic number of iterations even on long chains.
    """
    edges = edges.filter("node <> root")
    while True:
        edges, metrics = materialize_with_metrics(edges.distinct(), rows="count(*)")
        star_edges = materialize(
            edges.coalesce(metrics["rows"] // edges_per_task + 1)
            .mapInArrow(
                lambda batches: _contract_partition(batches, edges_per_task),
                "node long, root long",
            )
            .distinct()
        )
        if _are_disjoint_stars(star_edges):
            return star_edges
        edges = _small_star(materialize(_large_star(star_edges)))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _are_disjoint_stars(star_edges: DataFrame) -> bool:
    """Check that every node with an assigned root appears in exactly one edge."""
    endpoints = star_edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    degrees = endpoints.groupBy("id").agg(
        *named_columns(has_root="bool_or(has_root)", links="count(*)")
    )
    return degrees.filter("has_root AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    neighbours = with_group_totals(
        symmetric_edges, "centre", "other", lowest="min(other)"
    )
    larger_neighbours = neighbours.filter("other > centre")
    return larger_neighbours.selectExpr(
        "other AS node", "least(centre, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_totals(edges, "node", "root", lowest="min(root)")
    return neighbours.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
