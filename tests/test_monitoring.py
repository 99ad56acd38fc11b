"""Tests that approximate metrics stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from reelfactor.plans import monitoring
from tests.brute_force import ReferenceSite, filter_scorable, score
from tests.helpers import collect_by_key


@pytest.fixture(params=["odd rows", "supplied"])
def any_site(request, site, supplied):
    return site if request.param == "odd rows" else ReferenceSite(supplied("sf0.01"))


def iter_scored_ratings(site, name):
    model = site.model(name)
    ratings = {row["rating_id"]: row for row in site.table("ratings")}
    for example in filter_scorable(site.rating_examples, model):
        yield ratings[example.id], score(model, example.features)


def test_monthly_roc_auc_is_within_tolerance(spark, any_site):
    actual = collect_by_key(monitoring.approx_roc_auc(spark, any_site.folder), "month")

    scores_by_month = defaultdict(lambda: ([], []))
    for rating, prediction in iter_scored_ratings(any_site, "like"):
        scores_by_month[rating["ts"].date().replace(day=1)][
            rating["rating"] >= 3
        ].append(prediction)
    assert actual.keys() == scores_by_month.keys()
    for month, (negatives, positives) in scores_by_month.items():
        ranks = [
            np.searchsorted(sorted(negatives), positives, side)
            for side in ("left", "right")
        ]
        expected = [month, len(positives), len(negatives)]
        auc = pytest.approx(np.mean(ranks) / len(negatives), abs=0.005)
        assert list(actual[month].values()) == [*expected, auc]


def test_error_quantiles_are_within_tolerance(spark, any_site):
    actual = collect_by_key(
        monitoring.approx_error_quantiles(spark, any_site.folder), "movie_id"
    )

    errors_by_movie = defaultdict(list)
    for rating, prediction in iter_scored_ratings(any_site, "rating"):
        errors_by_movie[rating["movie_id"]].append(abs(prediction - rating["rating"]))
    assert actual.keys() == errors_by_movie.keys()
    for movie, row in actual.items():
        errors = sorted(errors_by_movie[movie])
        count = len(errors_by_movie[movie])
        assert (row["examples"], row["max_error"]) == (count, pytest.approx(errors[-1]))
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                errors[min_rank - 1] - 1e-9
                <= row[column]
                <= errors[max_rank - 1] + 1e-9
            )


def test_feature_reach_is_within_tolerance(spark, any_site):
    actual = collect_by_key(
        monitoring.approx_feature_reach(spark, any_site.folder), "pos"
    )

    valid_ids = {example.id for example in any_site.rating_examples}
    raters = defaultdict(list)
    for rating in any_site.table("ratings"):
        for pos in (
            any_site.movies[rating["movie_id"]]
            if rating["rating_id"] in valid_ids
            else ()
        ):
            raters[pos].append(rating["user_id"])
    assert actual.keys() == raters.keys()
    for pos, users in raters.items():
        assert 1 <= actual[pos]["raters"] <= actual[pos]["examples"] == len(users)
        assert actual[pos]["raters"] == pytest.approx(len(set(users)), rel=0.05, abs=2)
