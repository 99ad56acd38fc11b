"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Compute a similarity sketch and a shingle set digest for each text. Deduplicate identical sets.
2. Select as candidates the sets whose sketches share an LSH band and match in enough bins for the
   similarity threshold. Each connected component of candidates forms a cluster.
3. Fetch each cluster's texts once and verify the edges against the full shingle sets.

Only candidate texts are materialized, and no step enumerates all pairs in a bucket or cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    owners,
    segment_sums,
    text_bytes,
)
from reelfactor.llm.columns import restore_columns, stash_columns, sanitize_text
from reelfactor.llm.components import connected_components
from reelfactor.llm.groups import with_group_totals
from reelfactor.llm.shingles import SHINGLE_WORDS, shingle_sets
from reelfactor.llm.sketches import Banding, similarity_sketches
from reelfactor.llm.tiles import Tiling, connect_similar
from reelfactor.llm.workers import apply_in_chunks
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SKETCH_CHUNK_SIZE = 2**20
# Candidates are found per text, not per id, since one id may have any number of unrelated texts.
# A hash collision only makes a cluster larger, because verified edges are keyed by document id.
_VARIANT = "xxhash64(bigint(doc_id), string(text))"


def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    banding: Banding = Banding(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if their Jaccard similarity is at least ``banding.percent``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words match nothing, and long texts are not truncated. Rows that
    share an id are treated as one document with several texts, and each gets that document's
    result. Rows with a null id are not compared: they have no component and are kept. Other columns
    are ignored, and empty input returns no rows.
    """
    sketch_fn = partial(_sketch, shingle_words, banding.bins)
    sketch_schema = "struct<n_shingles: bigint, digest: binary, sketch: binary>"
    sketch_col = apply_in_chunks(
        sketch_fn, sanitize_text("text"), sketch_schema, _SKETCH_CHUNK_SIZE
    )
    key_cols = named_columns(node="bigint(doc_id)", variant=_VARIANT)
    sketches = docs.select(*key_cols, sketch_col.alias("sketched"))
    sketches = materialize(
        sketches.selectExpr(
            "node", "variant", "sketched.*", "spark_partition_id() AS origin"
        )
    )

    exact_duplicates = with_group_totals(
        sketches.filter("node IS NOT NULL AND n_shingles > 0").select(
            "node", "digest", "origin"
        ),
        "digest",
        "node, origin",
        having="root < highest",
        root="min(node)",
        highest="max(node)",
    )
    clusters = _candidate_clusters(sketches, banding, tiling)
    texts = docs.select(
        *key_cols, *named_columns(payload=sanitize_text("text"))
    ).filter("node IS NOT NULL")
    texts = Lookup.of(clusters, "variant").join(texts).distinct()
    texts = materialize(texts.selectExpr("*", "octet_length(payload) AS size"))
    verified_edges = connect_similar(
        texts.drop("payload"),
        texts.select("node", "variant", "payload"),
        partial(_compare_sets, shingle_words, banding.percent),
        tiling,
    )

    components = connected_components(
        verified_edges.union(exact_duplicates.select("node", "root"))
    )
    labelled = Lookup.of(components, "node").join(
        sketches.select("node", "n_shingles"), "left"
    )
    return labelled.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, banding: Banding = Banding()
) -> DataFrame:
    """Return the rows that :func:`duplicate_groups` keeps, with the input columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    doc_status = (
        duplicate_groups(docs, shingle_words, banding)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(kept="bool_and(kept)", copies="count(*)"))
    )
    duplicate_ids = Lookup.of(
        doc_status.filter("NOT kept OR copies > 1").drop("copies"), "doc_id"
    )
    rows = stash_columns(docs, doc_id="bigint(doc_id)", text=sanitize_text("text"))
    kept_rows = duplicate_ids.join(rows, "left_anti")
    repeated_kept_ids = Lookup.of(duplicate_ids.table.filter("kept"), "doc_id")
    if repeated_kept_ids.rows:
        # Break ties on the whole row, serialized as JSON because not every type is orderable.
        max_row_expr = "max_by(struct(*), struct(text, to_json(struct(*))))"
        deduplicated = (
            repeated_kept_ids.join(rows, "left_semi")
            .groupBy("doc_id")
            .agg(*named_columns(chosen=max_row_expr))
        )
        kept_rows = kept_rows.unionByName(deduplicated.select("chosen.*"))
    return restore_columns(kept_rows, docs)


def _candidate_clusters(
    sketches: DataFrame, banding: Banding, tiling: Tiling
) -> DataFrame:
    """Return ``variant``, ``typicality`` and ``group_id`` per distinct set with a candidate."""
    distinct_sets = materialize(
        sketches.filter("node IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "sketch")
        .agg(*named_columns(node="min(variant)"))
        .selectExpr("node", "0 AS variant", "sketch AS payload")
    )
    band_expr = f"substring(payload, band * {banding.rows} + 1, {banding.rows})"
    band_buckets = distinct_sets.selectExpr(
        "*", f"explode(sequence(0, {banding.bands - 1})) AS band"
    ).selectExpr("node", f"xxhash64(band, {band_expr}) AS group_id")
    shared_buckets = with_group_totals(
        band_buckets, "group_id", "node", having="n > 1", n="count(*)"
    )
    # The set with the most band collisions is the most central one in its cluster.
    members = materialize(
        shared_buckets.selectExpr(
            "group_id",
            "node",
            "0 AS variant",
            "sum(n - 1) OVER (PARTITION BY node) AS typicality",
            f"{banding.bins} AS size",
        )
    )
    candidate_edges = connect_similar(
        members,
        distinct_sets,
        partial(_compare_sketches, banding.least_agreement),
        tiling,
    )
    clusters = connected_components(candidate_edges).selectExpr(
        "explode(array(node, root)) AS node", "root AS group_id"
    )
    return (
        clusters.unionByName(
            members.select("node", "typicality"), allowMissingColumns=True
        )
        .groupBy(*named_columns(variant="node"))
        .agg(*named_columns(typicality="max(typicality)", group_id="max(group_id)"))
        .filter("group_id IS NOT NULL")
    )


def _sketch(width: int, bins: int, texts: pa.Array) -> pa.StructArray:
    """Compute each text's shingle count, set digest and similarity sketch.

    One byte per bin is enough, because collisions can only add candidates.
    """
    sets = shingle_sets(texts, width)
    offsets = lengths_to_offsets(sets.sizes)
    digests = np.column_stack(
        [segment_sums(sets.hashes, offsets), segment_sums(mix64(sets.hashes), offsets)]
    )
    sketches = similarity_sketches(sets, bins).astype(np.uint8)
    row_offsets = np.arange(len(texts) + 1)
    return pa.StructArray.from_arrays(
        [
            sets.sizes,
            binary_array(digests, 16 * row_offsets),
            binary_array(sketches, bins * row_offsets),
        ],
        ["n_shingles", "digest", "sketch"],
    )


def _compare_sketches(
    least: int, payloads: pa.Array, tiles: np.ndarray
) -> PairPredicate:
    sketches = text_bytes(payloads)[0].reshape(len(tiles), -1)
    return (
        lambda left, right: np.count_nonzero(sketches[left] == sketches[right], axis=1)
        >= least
    )


def _compare_sets(
    width: int, percent: int, texts: pa.Array, tiles: np.ndarray
) -> PairPredicate:
    """Build a predicate that tests exact Jaccard similarity against ``percent``.

    Each set is stored as a bitset, with one bit per shingle that occurs more than once in its tile.
    """
    hashes, sizes = shingle_sets(texts, width)
    offsets = lengths_to_offsets(sizes)
    tile_bounds = offsets[np.searchsorted(tiles, np.arange(tiles[-1] + 2))].tolist()
    bit_indices = np.empty(len(hashes), np.int64)
    for start, stop in zip(tile_bounds, tile_bounds[1:], strict=False):
        _, inverse, counts = np.unique(
            hashes[start:stop], return_inverse=True, return_counts=True
        )
        bit_indices[start:stop] = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[
            inverse
        ]
    row_indices = owners(sizes)[bit_indices >= 0]
    bit_indices = bit_indices[bit_indices >= 0]
    bitsets = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    word_indices = row_indices * bitsets.shape[1] + bit_indices // 64
    np.add.at(
        bitsets.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    bitset_widths = np.zeros(len(sizes), np.int64)
    np.maximum.at(bitset_widths, row_indices, bit_indices // 64 + 1)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        trimmed = bitsets[:, : bitset_widths[left].max()]
        intersection = np.bitwise_count(trimmed[left] & trimmed[right]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * intersection >= percent * (
            sizes[left] + sizes[right] - intersection
        )

    return are_similar
