from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from reelfactor.llm.arrays import GOLDEN_GAMMA, mix64
from reelfactor.llm.fingerprints import (
    Fingerprinter,
    as_hex,
    bin_minima,
    densify,
    probe,
)
from reelfactor.llm.shingles import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    shingles_of,
    table,
)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a\tB ",
        "b a",
        "a b a b a b",
        "É",
        "é",
    ]
    hashes, sizes = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hash_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    reference_sets = [shingles_of(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, reference_sets))
    overlaps = [len(a & b) for a in reference_sets for b in reference_sets]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == overlaps


def test_binning_and_densification_match_brute_force():
    sets = shingle_sets(
        pa.array(
            [
                generate_prose(seed, num_words)
                for seed, num_words in enumerate([1, 9, 300])
            ]
        ),
        1,
    )
    dense = densify(bin_minima(sets, 64))
    for hashes, row in zip(
        np.split(sets.hashes, np.cumsum(sets.sizes)[:-1]), dense, strict=True
    ):
        bins = {value >> 58: value for value in sorted(hashes.tolist(), reverse=True)}
        for bin_idx, value in enumerate(row.tolist()):
            probes = (probe(np.array([bin_idx]), np.array([n]), 64)[0] for n in count())
            fill_value = bins[
                next(donor for donor in probes if donor in bins)
            ] + bin_idx * int(GOLDEN_GAMMA)
            assert value == bins.get(
                bin_idx, mix64(np.array([fill_value % 2**64], np.uint64))[0]
            )


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits):
    pairs = [
        (
            generate_prose(seed, num_words),
            replace_random_words(
                generate_prose(seed, num_words), seed, num_words // 15
            ),
        )
        for seed in range(100)
        for num_words in (30, 600)
    ]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in (map(shingles_of, p, (5, 5)) for p in pairs)
    ]
    pairs_df = table(
        spark, ((i, *p) for i, p in enumerate(pairs)), "doc_id long, a string, b string"
    )
    fingerprinter = Fingerprinter(bits=bits)
    fingerprints_df = fingerprinter.add(fingerprinter.add(pairs_df, "a", "a"), "b", "b")
    similarity_df = fingerprints_df.select(
        "doc_id", fingerprinter.similarity("a", "b").alias("near")
    )
    errors = (
        np.array([row["near"] for row in collect_sorted_by_id(similarity_df)])
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.08


def test_similarity_of_identical_unrelated_and_empty_texts(spark):
    pairs = [
        (generate_prose(1, 400_000),) * 2,
        (generate_prose(1, 900), generate_prose(2, 900)),
    ]
    pairs += [(None, " "), ("", generate_prose(3, 900))]
    pairs_df = table(
        spark, ((i, *p) for i, p in enumerate(pairs)), "doc_id long, a string, b string"
    )
    fingerprinter = Fingerprinter()
    fingerprints_df = fingerprinter.add(
        fingerprinter.add(pairs_df, "a", "a"), "b", "b"
    ).selectExpr("*", "if(false, a, NULL) AS c")
    estimates = {
        "near": fingerprinter.similarity("a", "b"),
        "none": fingerprinter.similarity("a", "c"),
    }
    rows = collect_sorted_by_id(fingerprints_df.withColumns(estimates))
    assert [row["near"] for row in rows] == [1, pytest.approx(0, abs=0.06)] * 2
    assert {row["none"] for row in rows} == {None}


def test_single_shingle_texts_have_distinct_fingerprints(spark):
    docs = Fingerprinter().add(documents(spark, [f"word{i}" for i in range(100)]))
    assert docs.select("fingerprint").distinct().count() == 100


def test_hex_encoding(spark):
    docs = Fingerprinter().add(documents(spark, [None, "word"]))
    null_row, word_row = collect_sorted_by_id(
        docs.select("doc_id", as_hex("fingerprint").alias("digits"))
    )
    assert null_row["digits"] == "f" * 256
    assert len(word_row["digits"]) == 256


def test_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=10, bits=3)
