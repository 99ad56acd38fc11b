"""Report tests on a synthetic dataset small enough to compute every expected value by hand.

All factors and user weights are zero, so each score equals the movie's weight.
"""

from math import log2, nan

import pytest

from reelfactor.operators.catalog import candidate_ids
from reelfactor.operators.ranking import build_user_profiles
from reelfactor.operators.submissions import SubmissionLookups
from reelfactor.operators.training import TrainingSettings
from reelfactor.plans import evaluation, ingestion, monitoring, ranking, serving
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Store
from tests.helpers import collect_rows
from tests.made_up_site import START_TIME, records, write_tables

RATING_SCORES = {1: 4.0, 2: 3.0, 3: 3.0, 4: 1.0}
LIKE_SCORES = {1: 2.0, 2: 0.5, 3: 0.5, 4: -0.0001}


def weights(positions):
    models = ("rating", 5, RATING_SCORES), ("like", 4, LIKE_SCORES)
    return [
        (name, pos, w.get(pos, 0.0), [0.0] * k)
        for name, k, w in models
        for pos in positions
    ]


TABLES = {
    "movies": [
        (1, "One", "Drama| Drama |Noir", " Ann ", "Bo", "Bo", "", 9.0, "1", "1"),
        (2, "Two", "drama", "Ann", None, None, "Peru", 6.0, "2", "1"),
        (3, None, None, None, None, None, None, 7.0, "3", "1"),
        (4, "Four", "|", None, None, None, None, nan, "4", "1"),
    ],
    "users": [
        (7, "ada", 10, 1.0),
        (7, "ada", 10, 1.0),
        (7, "Ada", 10, 1.0),
        (8, "ada", 11, 1.0),
    ],
    "ratings": [
        (1, START_TIME, 7, 1, 5.0),
        (2, START_TIME, 7, 1, 2.0),
        (3, START_TIME, 7, 3, 3.0),
        (4, START_TIME, 8, 2, 1.0),
        (5, START_TIME, 8, 3, 4.0),
        (6, START_TIME, 8, 4, 3.0),
        (7, START_TIME, 7, 2, nan),
        (8, START_TIME, 9, 99, None),
    ],
    "web_requests": [
        (key, START_TIME, "history", name, None, None)
        for key, name in enumerate(["ada", "ada", "ADA", None])
    ],
    "seen_lists": [(7, [1, None, 1, 99]), (7, [3, 4]), (8, None)],
    "recommendations": [(7, [None, 4, 99, 4, 2]), (8, None), (55, [3])],
    "base_weights": weights(RATING_SCORES)
    + [("dense", pos, 0.0, [0.0] * 4) for pos in range(16)],
    "user_weights": weights([10, 11]),
    "dense_examples": [(1, 0.0, [1.0] * 16), (2, 0.0, [1.0] * 16), (3, 1.0, [1.0])],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {name: records(name, rows) for name, rows in TABLES.items()}
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def assert_rows(df, expected):
    actual = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=lambda row: row[:2]
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_average_precision_groups_tied_scores(spark, folder):
    # Positives per score: 1 of 2 at score 2, 2 of 3 at 0.5, and 1 of 1 at the lowest score.
    like_ap = (1 / 2 + 2 * 3 / 5 + 4 / 6) / 4
    expected = [("dense", 2, 0, None), ("like", 6, 4, like_ap)]
    assert_rows(evaluation.average_precision(spark, folder), expected)


def test_threshold_curve_rounds_levels_down(spark, folder):
    expected = [
        (-1, 4, 2, 4 / 6, 1, 1),
        (500, 3, 2, 3 / 5, 3 / 4, 1),
        (2000, 1, 1, 0.5, 0.25, 0.5),
    ]
    assert_rows(evaluation.threshold_curve(spark, folder), expected)


def test_ranking_quality_breaks_ties_by_id_and_ignores_non_candidates(spark, folder):
    # Every user's ranking is 1, 2, 3. Movie 4 is liked but is not a candidate.
    expected = [
        (7, 2, 2, 1, 1, (1 + 1 / 2) / (1 + 1 / log2(3))),
        (8, 1, 1, 3, 1, 1 / 2),
    ]
    assert_rows(ranking.ranking_quality(spark, folder), expected)


def test_error_by_genre_counts_an_example_once_per_distinct_genre(spark, folder):
    expected = [
        ("(none)", 3, 2, 10 / 3, 7 / 3, 5 / 3),
        ("Drama", 2, 1, 3.5, 4, 2.5),
        ("Noir", 2, 1, 3.5, 4, 2.5),
        ("drama", 1, 1, 1, 3, 4),
    ]
    assert_rows(monitoring.error_by_genre(spark, folder), expected)


def test_store_audit_counts_each_issue_independently(spark, folder):
    expected = [
        (7, "bad_rating", 1),
        (7, "not_marked_seen", 1),
        (7, "repeated_id", 2),
        (8, "not_marked_seen", 3),
        (8, "shadowed_name", 1),
        (9, "bad_rating", 1),
        (9, "not_marked_seen", 1),
        (9, "unknown_movie", 1),
        (9, "unknown_rater", 1),
    ]
    assert_rows(ingestion.store_audit(spark, folder), expected)


def test_rating_history_keeps_repeat_ratings_without_join_fanout(spark, folder):
    ratings = [(1, "One", 5), (2, "One", 2), (3, None, 3), (7, "Two", None)]
    assert_rows(
        serving.rating_history(spark, folder), [("ada", *row) for row in ratings]
    )


def test_recommendation_details_preserve_original_slot_numbers(spark, folder):
    expected = [
        (7, 2, 5, "Two", "drama", "Ann", None, None, "Peru", 6),
        (7, 4, 2, "Four", "|", None, None, None, None, None),
        (55, 3, 1, None, None, None, None, None, None, 7),
    ]
    assert_rows(serving.recommendation_details(spark, folder), expected)


def test_user_profiles_filter_seen_movies_to_candidates(spark, folder):
    store = Store(spark, folder)
    users, seen_lists, movies = map(store.read, ("users", "seen_lists", "movies"))
    profiles = build_user_profiles(
        users, seen_lists, candidate_ids(movies), load_current_model(store)
    )
    assert dict(profiles.select("user_id", "seen").collect()) == {7: [1, 3], 8: []}


def test_ingestion_resolves_only_user_names_in_batch(spark, folder):
    tables = map(Store(spark, folder).read, ("web_requests", "users", "movies"))
    names = SubmissionLookups.of(*tables).names.table.select(
        "user_name", "user_id", "user_pos"
    )
    assert names.collect() == [("ada", 7, 10)]
