"""Tests for scoring when the model and user tables are too large to broadcast."""

from collections import Counter

import pytest

from reelfactor.operators import lookup
from reelfactor.operators.examples import IS_VALID
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.model import Model
from reelfactor.operators.scoring import compute_gradients, score_pairs, score_sparse
from reelfactor.plans import sql
from reelfactor.plans.evaluation import fm_evaluate
from reelfactor.plans.scoring import fm_gradients
from reelfactor.scratch import create_local_dataframe
from tests.compare import assert_same_rows, run_sql
from tests.helpers import get_query_plan, collect_shuffle_stats

EXAMPLES, USERS, SHARED = 4_000, 2_000, 8


@pytest.fixture
def shrink_limit(spark, monkeypatch):
    """Yield a function that lowers the broadcast limit to fit shared features but not all users."""
    monkeypatch.setattr(lookup, "SAMPLE_SHARE", 0.5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda size=20_000: spark.conf.set(lookup.BROADCAST_SETTING, str(size))
    spark.conf.unset(lookup.BROADCAST_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def model(spark):
    weight_exprs = "id AS pos", "sin(id) AS w", "array(cos(id), sin(3 * id)) AS v"
    return Model.from_rows(
        spark.range(-1, SHARED + USERS).selectExpr(*weight_exprs), 2, "mse"
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples that each have all shared features and one user feature.

    The data is skewed: one user accounts for 20% of the examples.
    """
    return spark.range(EXAMPLES).selectExpr(
        "id AS example_id",
        "double(id % 5) AS label",
        f"array_append(sequence(0L, {SHARED - 1}), {SHARED} + if(id % 5 = 0, 0, id % {USERS})) pos",
        f"array_repeat(1D / (1 + id % 3), {SHARED + 1}) AS val",
    )


@pytest.fixture(scope="module")
def with_odd_examples(spark, examples):
    # Synthetic duplicate and malformed rows.
    edge_cases = [(-1, 2.0, [1, 501], [1.0, 2.0])] * 2 + [
        (-1, 2.0, [502, 2], [1.0, 0.5]),
        (-1, 3.0, [2], [1.0]),
        (None, 1.0, [3, 503], [1.0, 1.0]),
        (None, 1.0, [504], [1.0]),
        (-2, None, [1, 506], [1.0, 1.0]),
        (-3, 1.0, [], []),
        (-4, 1.0, None, None),
        (-5, 1.0, [1, None], [1.0, 1.0]),
        (-6, 1.0, [1, 507], [1.0]),
        (-7, 1.0, [1, 1, 508, 508], [1.0] * 4),
        (-8, 1.0, [1, 2**40], [1.0, 1.0]),
        (-9, 1.0, list(range(600, 700)), [0.1] * 100),
        (-10, 0.0, [1, 509], [1.0, 1.0]),
        (-10, -0.0, [2, 511], [1.0, 1.0]),
    ]
    return examples.union(
        create_local_dataframe(spark, edge_cases, examples.schema.toNullable().toDDL())
    )


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: key 0, an unmatched key and null each make up 20% of the rows."""
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 10_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_width, popular_rows, scans", [(1, 2, 2), (5_000, 0, 1)])
def test_skew_join_matches_regular_join(
    spark, facts, shrink_limit, how, hot_width, popular_rows, scans
):
    shrink_limit()
    text_expr = f"repeat(string(id), if(id % 400 = 0, 10 * {hot_width}, 1)) AS text"
    table = spark.range(600).selectExpr("int(id % 400) AS key", text_expr)
    split = Lookup.of(table, "key").split(facts, how)
    joined = split.completed(facts, how)

    assert split.popular.rows == popular_rows
    assert get_query_plan(joined).count("Range (0, 10000") == scans
    actual, expected = (
        Counter(df.selectExpr("id", "key", "md5(text)").collect())
        for df in (joined, facts.join(table, "key", how))
    )
    assert actual == expected


def test_hot_key_broadcast_size_is_bounded_for_large_fact_table(spark, shrink_limit):
    shrink_limit()
    table = Lookup.of(spark.range(2_000).toDF("key"), "key")
    facts = spark.range(400_000).selectExpr("bigint(pow(2000, id / 400000)) AS key")
    assert 0 < table.split(facts).popular.size <= 20_000 / 4


def test_rare_keys_use_sort_merge_join_only_above_task_hash_limit(
    spark, facts, shrink_limit, monkeypatch
):
    shrink_limit()
    table = Lookup.of(spark.range(600).toDF("key"), "key")
    assert "Sort" not in get_query_plan(table.split(facts).rare)
    monkeypatch.setattr(lookup, "HASHED_BYTES_PER_TASK", 10)
    assert "SortMergeJoin" in get_query_plan(table.split(facts).rare)


def test_weight_join_shuffles_only_rare_feature_terms(examples, model, shrink_limit):
    shrink_limit()
    for result in (
        compute_gradients(examples, model, 0.01),
        score_sparse(examples, model),
    ):
        assert (
            max(row_count for _, row_count in collect_shuffle_stats(result))
            <= 2 * EXAMPLES
        )


def test_gradient_partitions_scale_with_term_count(
    examples, model, shrink_limit, monkeypatch
):
    shrink_limit()
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(lookup, "parallelism", lambda _: 8)
    partition_ids = (
        compute_gradients(examples, model, 0.01)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert max(Counter(partition_ids).values()) <= 2_000


def test_ratings_with_hot_user_key_are_not_shuffled(spark, model, shrink_limit):
    shrink_limit()
    users = spark.range(USERS).selectExpr(
        "id AS user_id", f"id + {SHARED} AS pos", "1D AS val"
    )
    movies = spark.range(SHARED).selectExpr(
        "id AS movie_id", "string(id) AS pos", "'1' AS val"
    )
    pairs = spark.range(10_000).selectExpr(
        f"if(id % 5 = 0, 0, id % {USERS}) AS user_id", f"id % {SHARED} AS movie_id"
    )
    shuffles = collect_shuffle_stats(
        score_pairs(pairs, users, movies, "left", score=model)
    )
    assert [row_count for columns, row_count in shuffles if "movie_id" in columns] == [
        8_000
    ]


def test_edge_case_scores_match_across_broadcast_limits(
    with_odd_examples, model, shrink_limit
):
    def collect_scores():
        scored = score_sparse(with_odd_examples, model)
        return scored.selectExpr("* EXCEPT (label)", "int(label)").toArrow()

    broadcast_result = collect_scores()
    shrink_limit()
    assert_same_rows(collect_scores(), broadcast_result)


def test_edge_case_gradients_match_across_broadcast_limits(
    with_odd_examples, model, shrink_limit
):
    def collect_gradients():
        return (
            compute_gradients(with_odd_examples.filter(IS_VALID), model, 0.01)
            .toArrow()
            .sort_by("grad_w")
        )

    broadcast_result = collect_gradients()
    shrink_limit()
    assert_same_rows(collect_gradients(), broadcast_result)


@pytest.mark.parametrize("limit", [2_000, 20_000])
def test_fm_gradients_matches_sql_across_broadcast_limits(
    spark, site, shrink_limit, limit
):
    shrink_limit(limit)
    expected = run_sql(sql.load_job_query("fm_gradients"), site.folder)
    assert_same_rows(fm_gradients(spark, site.folder).toArrow(), expected)


@pytest.mark.parametrize("limit", [2_000, 20_000])
def test_fm_evaluate_matches_sql_across_broadcast_limits(
    spark, site, shrink_limit, limit
):
    shrink_limit(limit)
    expected = run_sql(sql.load_job_query("fm_evaluate"), site.folder)
    assert_same_rows(fm_evaluate(spark, site.folder).toArrow(), expected)
