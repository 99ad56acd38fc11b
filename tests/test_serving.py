"""Tests for serving recommendation requests."""

from collections import defaultdict

from reelfactor.operators import serving as serving_operators
from reelfactor.plans import serving
from reelfactor.sources.store import Store
from reelfactor.steps import views
from tests.brute_force import is_finite
from tests.helpers import assert_sampled_from, collect_by_key, collect_rows


def answers(spark, site):
    store = Store(spark, site.folder)
    requests = serving_operators.get_route_requests(store.read("web_requests"), "show")
    return collect_by_key(views.get_responses(store, requests), "request_id")


def test_each_request_returns_page_sampled_from_its_pool(spark, site):
    pages = defaultdict(list)
    for row in collect_rows(serving.serve_recommendations(spark, site.folder)):
        pages[row["request_id"]].append(row)

    catalog = {row["movie_id"]: row for row in site.table("movies")}
    assert pages.keys() == site.shows.keys()
    for request_id, cards in pages.items():
        user_recs = site.lists.get(site.names.get(site.shows[request_id]))
        assert_sampled_from(
            [card["movie_id"] for card in cards],
            user_recs or site.reviewed_above(8),
            10,
        )
        assert sorted(card["slot"] for card in cards) == list(range(1, len(cards) + 1))
        for card in cards:
            *details, review, _, _ = catalog[card["movie_id"]].values()
            expected = ["personal" if user_recs else "cold_start", *details]
            assert list(card.values())[2:] == [
                *expected,
                review if is_finite(review) else None,
            ]


def test_repeated_requests_return_different_pages(spark, site):
    responses = answers(spark, site)
    pages = [
        responses[key]["movie_ids"]
        for key, name in site.shows.items()
        if name == "guest"
    ]
    assert len(set(map(frozenset, pages))) == len(pages) > 1


def test_pages_are_unchanged_when_cold_start_pool_exceeds_inline_limit(
    spark, site, monkeypatch
):
    inlined = answers(spark, site)
    monkeypatch.setattr(serving_operators, "INLINE_POOL", 3)
    assert answers(spark, site) == inlined


def test_cold_start_page_is_empty_without_top_rated_movies(spark, site, site_with):
    movies_at_threshold = [row | {"review_score": 8.0} for row in site.table("movies")]
    responses = answers(spark, site_with(movies=movies_at_threshold)).values()
    cold_start = [row for row in responses if row["source"] == "cold_start"]
    assert cold_start and all(
        (row["pool_size"], row["movie_ids"]) == (0, []) for row in cold_start
    )
