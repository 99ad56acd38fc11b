"""Jobs that serve web requests in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.operators import serving
from reelfactor.operators.catalog import movie_cards
from reelfactor.sources.store import Replace, Store
from reelfactor.steps.views import get_responses, read_recommendation_tables
from reelfactor.tasks import run_concurrently


def serve_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build ten movie cards for each recommendation request, and write them to ``answer_cards``.

    Falls back to top-rated movies for visitors without stored recommendations.
    """
    store = Store(spark, data_dir, store_dir)
    requests = serving.get_route_requests(store.read("web_requests"), "show")
    responses, cards = run_concurrently(
        spark,
        lambda: get_responses(store, requests),
        lambda: movie_cards(store.read("movies")),
    )
    store.commit(
        "serve", Replace("answer_cards", serving.answer_cards(responses, cards))
    )
    return store.read("answer_cards")


def serve_route(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count daily requests by outcome: a personalized page, or the reason for a fallback."""
    store = Store(spark, data_dir, store_dir)
    requests = serving.get_route_requests(store.read("web_requests"), "show")
    return serving.count_daily_outcomes(
        requests,
        serving.build_recommendation_lookup(
            requests, *read_recommendation_tables(store)
        ),
    )


def rating_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all titles and ratings for each user whose history was requested."""
    store = Store(spark, data_dir, store_dir)
    requests = store.read("web_requests").filter("route = 'history'")
    return serving.get_rating_histories(
        requests, *map(store.read, ("users", "ratings", "movies"))
    )


def recommendation_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode all stored lists into movie cards, and write them to ``recommendation_cards``."""
    store = Store(spark, data_dir, store_dir)
    cards = serving.build_recommendation_cards(
        store.read("recommendations"), movie_cards(store.read("movies"))
    )
    store.commit("list cards", Replace("recommendation_cards", cards))
    return store.read("recommendation_cards")
