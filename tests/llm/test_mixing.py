import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from reelfactor.llm import queries
from reelfactor.llm.mixing import (
    compute_balanced_weights,
    mix_sources,
    schedule_sources,
)
from reelfactor.llm.pfair import pfair_period, pfair_slots
from tests.llm.corpora import collect_sorted_by_id, table

SCHEMA = "doc_id long, source string, text string"


def corpus(spark, sizes, length_fn=lambda doc_id: 10):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark, ((i, name, "x" * length_fn(i)) for i, name in enumerate(sources)), SCHEMA
    )


@pytest.mark.parametrize("seed", range(20))
def test_pfair_lag_stays_below_one_block(seed):
    rng = random.Random(seed)
    weights = {n: rng.choice([1, 1, 2, 7, 50]) for n in range(rng.randint(1, 12))}
    period = sum(weights.values())
    schedule = pfair_period(weights)
    assert sorted(slot for slots in schedule.values() for slot in slots) == list(
        range(period)
    )
    for source, slots in schedule.items():
        for elapsed in range(period + 1):
            used = sum(slot < elapsed for slot in slots)
            assert abs(used - Fraction(elapsed * weights[source], period)) < 1


@pytest.mark.parametrize("seed", range(4))
def test_partitioned_schedule_matches_full_period_schedule(spark, seed):
    rng = random.Random(seed)
    weights = {n: rng.choice([1, 1, 2, 3, 7, 50, 601]) for n in range(30)}
    schedule = pfair_period(weights)
    expected = [
        (source, *entry) for source in schedule for entry in enumerate(schedule[source])
    ]
    slots_df = pfair_slots(spark, weights, sum(weights.values()))
    rows = slots_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:3] for row in rows) == expected
    assert len({row.task for row in rows}) > 1


def test_mix_matches_sequential_scheduling(spark):
    sizes = {"a": 90, "b": 23, "c": 40}
    weights = {"a": 10, "b": 4, "c": 2}
    used, expected = Counter(), []
    while True:
        released = [
            name
            for name in weights
            if used[name] * 16 // weights[name] <= len(expected)
        ]
        chosen = min(
            released,
            key=lambda name: (-(-(used[name] + 1) * 16 // weights[name]), name),
        )
        if used[chosen] == sizes[chosen]:
            break
        used[chosen] += 1
        expected.append(chosen)
    mixed = mix_sources(corpus(spark, sizes), weights, block_chars=10).collect()
    assert [row.source for row in mixed] == expected
    assert len({row.doc_id for row in mixed}) == len(mixed)


def test_variable_length_texts_have_contiguous_offsets_regardless_of_plan(
    spark, request
):
    docs = corpus(spark, {"hot": 600, "cold": 60}, lambda doc_id: 1 + doc_id * 37 % 250)
    rows = collect_sorted_by_id(
        schedule_sources(docs, {"hot": 3, "cold": 1}, block_chars=100)
    )
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["slot"], row["offset"])):
        assert row["release"] <= row["slot"] < row["deadline"]
        assert row["block"] * 100 + row["offset"] == end_offsets[row["source"]]
        end_offsets[row["source"]] += row["size"]
    request.getfixturevalue("large_tables")
    rescheduled_df = schedule_sources(
        docs.repartition(5), {"hot": 6, "cold": 2}, block_chars=100
    )
    assert collect_sorted_by_id(rescheduled_df) == rows


def test_small_sources_repeat_up_to_epoch_limit(spark):
    docs = corpus(spark, {"a": 50, "b": 4})
    mixed_df = mix_sources(docs, {"a": 1, "b": 1}, block_chars=10, epochs=3)
    counts = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    assert Counter((source, n) for (source, _), n in counts.items()) == {
        ("a", 1): 13,
        ("b", 3): 4,
    }


def test_handles_nulls_duplicates_and_unmatched_weights(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "a", ""),
        (2, "unweighted", "x"),
    ]
    weights = {"": 2, "a": 1, "absent": 5}
    actual = collect_sorted_by_id(
        schedule_sources(table(spark, rows, SCHEMA), weights, block_chars=1)
    )
    assert sorted(row["slot"] for row in actual[:2]) == [0, 1]
    assert [(row["slot"], row["selected"]) for row in actual[2:]] == [
        (2, True),
        (None, False),
    ]


def test_balanced_weights_cap_large_sources(spark):
    docs = corpus(spark, {"huge": 70, "large": 20, "small": 9, None: 1})
    assert compute_balanced_weights(docs, 0.4, 10) == {
        "huge": 15,
        "large": 15,
        "small": 9,
        "": 1,
    }
    assert compute_balanced_weights(docs, 1, 10) == {
        "huge": 70,
        "large": 20,
        "small": 9,
        "": 1,
    }


def test_small_sources_are_fully_retained_in_long_period(spark):
    sizes = {"huge": 300, "small": 5, "tiny": 1}
    docs = corpus(spark, sizes, lambda doc_id: 1000 if doc_id < 300 else 1)
    weights = compute_balanced_weights(docs, block_chars=1)
    counts = Counter(
        row.source for row in mix_sources(docs, weights, block_chars=1).collect()
    )
    assert (counts["small"], counts["tiny"]) == (5, 1)
    assert weights == {"huge": 239_999, "small": 5, "tiny": 1}


def test_schedule_with_huge_weights_is_bounded_by_corpus_size(spark):
    weights = {"a": 10**18 + 1, "b": 10**18}
    scheduled_df = schedule_sources(
        corpus(spark, {"a": 20, "b": 20}), weights, block_chars=10
    )
    mixed = scheduled_df.filter("selected").orderBy("slot").collect()
    assert [row.source for row in mixed] == ["a", "b"] * 20
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_tiny_sources_are_retained_with_individual_or_pooled_weights(spark):
    sizes = {"large": 60} | {f"tiny {i}": 1 for i in range(40)}
    docs = corpus(spark, sizes)
    assert compute_balanced_weights(docs, 1, 10) == sizes
    for weights in (sizes, {"large": 6, None: 4}):
        assert mix_sources(docs, weights, block_chars=10).count() == 100


def test_report_matches_target_shares(spark, supplied):
    rows = collect_sorted_by_id(queries.mixing_schedule(spark, supplied("sf0.1")))
    char_counts = Counter()
    for row in rows:
        char_counts[row["source"], row["target_share"]] += row["size"] * row["selected"]
    assert len({row["doc_id"] for row in rows}) == len(rows)
    for (_, target_share), selected_chars in char_counts.items():
        assert selected_chars / char_counts.total() == pytest.approx(
            target_share, rel=0.1
        )
