import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelfactor.llm import queries, sql, tiles
from reelfactor.llm.arrays import GOLDEN_GAMMA, hash_to_range, mix64
from reelfactor.llm.components import connected_components
from reelfactor.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from reelfactor.llm.shingles import ShingleSets
from reelfactor.llm.sketches import Banding, similarity_sketches
from reelfactor.llm.tiles import Tiling
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    shingles_of,
    table,
)
from tests.llm.statements import run_statement


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_groups(texts, width):
    sets = [shingles_of(text, width) for text in texts]
    edges = (
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        {
            "doc_id": node,
            "n_shingles": len(sets[node]),
            "component_id": root,
            "kept": node == root,
        }
        for node, root in brute_force_components(range(len(texts)), edges).items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a near-threshold cluster, a transitive chain, exact duplicates and boundary pairs."""
    cluster = [
        replace_random_words(generate_prose(0, 100), seed, seed % 9)
        for seed in range(150)
    ]
    words = generate_prose(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    borderline = ["a b c d e f", "A B C D E", "p q r s t", "p q r s"]
    others = [generate_prose(seed, 60) for seed in range(2, 30)] + [
        generate_prose(30, 40_000),
        generate_prose(30, 39_000),
    ]
    texts = (
        cluster
        + chain
        + borderline
        + others
        + [generate_prose(2, 60)] * 70
        + EDGE_CASE_TEXTS * 2
    )
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "tiling"), [(5, Tiling()), (2, Tiling(rows=12, size=6000))]
)
def test_groups_match_brute_force(spark, texts, width, tiling):
    groups_df = duplicate_groups(documents(spark, texts), width, tiling=tiling)
    assert collect_sorted_by_id(groups_df) == brute_force_groups(texts, width)


def test_groups_match_brute_force_without_broadcast_joins(spark, texts, large_tables):
    assert collect_sorted_by_id(
        duplicate_groups(documents(spark, texts), 2)
    ) == brute_force_groups(texts, 2)


def test_report_matches_reference_sql(spark, supplied):
    expected = run_statement(sql.load_sql("duplicate_groups"), supplied("sf0.01"))
    assert_same_rows(
        queries.near_duplicates(spark, supplied("sf0.01")).toArrow(), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_prose(1, 50)
    text_b = generate_prose(2, 50)
    rows = [
        (None, text_a, 1),
        (4, text_a, 2),
        (4, text_a, 2),
        (7, text_a, 3),
        (7, text_b, 4),
        (9, text_b, 5),
    ]
    docs = table(
        spark,
        [*rows, (11, None, 6), (12, None, 7)],
        "doc_id long, text string, kept int",
    )
    groups = [
        (row["doc_id"], row["component_id"])
        for row in collect_sorted_by_id(duplicate_groups(docs))
    ]
    assert groups == [
        (None, None),
        (4, 4),
        (4, 4),
        (7, 4),
        (7, 4),
        (9, 4),
        (11, 11),
        (12, 12),
    ]
    deduplicated = [
        (row["doc_id"], row["kept"])
        for row in collect_sorted_by_id(drop_near_duplicates(docs))
    ]
    assert deduplicated == [(None, 1), (4, 2), (11, 6), (12, 7)]


def test_texts_sharing_a_hot_id_are_not_paired_with_each_other(spark, monkeypatch):
    hot_id_texts = [generate_prose(seed, 100) for seed in range(120)]
    rows = [(500, text) for text in hot_id_texts] + [(900, generate_prose(900, 100))]
    rows += [(key, f"{text} More.") for key, text in enumerate(hot_id_texts, 1)]
    row_counts = []
    original_search = tiles._search_tiles

    def search_spy(*args, **kwargs):
        result_df = original_search(*args, **kwargs)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(tiles, "_search_tiles", search_spy)
    actual = collect_sorted_by_id(duplicate_groups(table(spark, rows)))
    assert [row["component_id"] for row in actual] == [1] * 240 + [900]
    sketch_pass_count, text_pass_count = row_counts
    assert sketch_pass_count <= 240 * Banding().bands and text_pass_count == 240


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(2).sample(range(-500, 500), 150)
    edges = [*pairwise(nodes[:40]), *((nodes[40], node) for node in nodes[40:120])]
    edges += [(b, a) for a, b in zip(nodes[120::2], nodes[121::2], strict=True)] * 2
    components_df = connected_components(
        table(spark, edges, "node long, root long").repartition(4), 30
    )
    expected = {
        node: root
        for node, root in brute_force_components(nodes, edges).items()
        if node != root
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_sketches_match_brute_force_over_all_rounds():
    sizes = np.array([1, 0, 2, 30, 500])
    hashes = np.random.default_rng(0).integers(2**64, size=sizes.sum(), dtype=np.uint64)
    sketches = similarity_sketches(ShingleSets(hashes, sizes), 16)
    for doc_hashes, sketch in zip(
        np.split(hashes, np.cumsum(sizes)[:-1]), sketches, strict=True
    ):
        expected = [2**64 - 1] * 16
        for round_idx in range(32):
            round_hashes = mix64(
                doc_hashes + np.array([round_idx + 1], np.uint64) * GOLDEN_GAMMA
            )
            for hash_value, bin_idx in zip(
                round_hashes.tolist(), hash_to_range(round_hashes, 16), strict=True
            ):
                bin_idx = bin_idx if round_idx < 16 else round_idx - 16
                expected[bin_idx] = min(
                    expected[bin_idx], round_idx << 32 | hash_value % 2**32
                )
        assert sketch.tolist() == expected
        assert not len(doc_hashes) or max(expected) < 2**64 - 1


@pytest.mark.parametrize("union", [10, 1000])
def test_pairs_at_threshold_share_a_band_and_meet_min_agreement(union):
    banding, num_pairs = Banding(), 1500
    hashes = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, union), dtype=np.uint64
    )
    left, right = (
        similarity_sketches(
            ShingleSets(subset.ravel(), np.full(num_pairs, subset.shape[1])),
            banding.bins,
        )
        for subset in (hashes[:, union // 10 :], hashes[:, : -union // 10])
    )
    matches = left == right
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.mean(axis=1).std() < 1.05 * (0.8 * 0.2 / banding.bins) ** 0.5
    assert matches.sum(axis=1).min() >= banding.least_agreement
    assert matches.reshape(num_pairs, banding.bands, -1).all(axis=2).any(axis=1).all()
