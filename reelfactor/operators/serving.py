"""Serve requests for recommendations and rating histories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.numbers import constant_array, finite_or_null
from reelfactor.functions.randomness import sample_indices
from reelfactor.functions.times import utc_day
from reelfactor.operators.catalog import known_movies, top_rated
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.ordering import add_row_numbers
from reelfactor.operators.seen import collect_seen_sets, with_seen
from reelfactor.operators.users import resolve_requested_users
from reelfactor.policy import PAGE_SIZE
from reelfactor.tasks import run_concurrently, parallelism

# A cold-start pool of up to this many movies is inlined into the query as an array literal.
INLINE_POOL = 20_000


def get_route_requests(requests: DataFrame, route: str) -> DataFrame:
    """Return the deduplicated requests (request_id, ts, user_name) for one route."""
    return (
        requests.filter(f"route = '{route}'")
        .select("request_id", "ts", "user_name")
        .distinct()
    )


def clean_recommendations(
    recommendations: DataFrame, catalog: Lookup, exclusions: DataFrame | None = None
) -> DataFrame:
    """Add ``pool``: the distinct ids of ``rec`` in their original order, excluding ids missing
    from ``catalog`` and the (user_id, movie_id) pairs in ``exclusions``."""
    recommended_pairs = recommendations.selectExpr(
        "user_id", "explode(rec) AS movie_id"
    )
    dropped = catalog.join(recommended_pairs, "left_anti")
    if exclusions is not None:
        # Aggregate only recommended pairs, so each user's set is bounded by their list size.
        join_keys = ["user_id", "movie_id"]
        dropped = dropped.unionByName(
            recommended_pairs.join(exclusions.distinct(), join_keys, "left_semi")
        )
    return with_seen(recommendations, collect_seen_sets(dropped)).selectExpr(
        "* EXCEPT (seen)",
        "array_except(coalesce(rec, array()), array_append(seen, NULL)) AS pool",
    )


def build_recommendation_lookup(
    requests: DataFrame, users: DataFrame, recommendations: DataFrame, movies: DataFrame
) -> Lookup:
    """Map each requested name to its ``user_id`` and ``pool`` of servable movies, null if empty."""
    requested_users, catalog = run_concurrently(
        users.sparkSession,
        lambda: resolve_requested_users(requests, users),
        lambda: known_movies(movies),
    )
    pools = clean_recommendations(
        requested_users.join(recommendations, "left_semi"), catalog
    )
    pools = pools.selectExpr("user_id", "if(array_size(pool) > 0, pool, NULL) AS pool")
    return Lookup.of(requested_users.table.join(pools, "user_id", "left"), "user_name")


def build_responses(
    requests: DataFrame,
    users: DataFrame,
    recommendations: DataFrame,
    movies: DataFrame,
    seed: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return (request_id, user_id, source, pool_size, movie_ids) for each request.

    Each page is sampled from the user's recommendations, falling back to the top-rated movies.
    Sampling is keyed on the request id, so a reload gets a new page and a replay gets the same one.
    """
    recommendation_lookup, cold_start_pool = run_concurrently(
        requests.sparkSession,
        lambda: build_recommendation_lookup(requests, users, recommendations, movies),
        lambda: _ColdStartPool(top_rated(movies)),
    )
    pool_size = f"coalesce(array_size(pool), {cold_start_pool.size}) AS pool_size"
    indices = f"{sample_indices('pool_size', size, 'request_id', seed)} AS places"
    samples = (
        recommendation_lookup.join(requests, "left")
        .selectExpr("*", pool_size)
        .selectExpr("*", indices)
    )
    return cold_start_pool.with_page(samples).selectExpr(
        "request_id",
        "user_id",
        "if(pool IS NULL, 'cold_start', 'personal') AS source",
        "pool_size",
        "if(pool IS NULL, cold_page, transform(places, place -> pool[place])) AS movie_ids",
    )


def answer_cards(responses: DataFrame, cards: Lookup) -> DataFrame:
    """Explode responses to one row per request and movie, with its 1-based ``slot`` and card."""
    slots = responses.selectExpr(
        "request_id", "source", "posexplode(movie_ids) AS (place, movie_id)"
    )
    return cards.join(slots).selectExpr(
        "request_id", "place + 1 AS slot", "source", *cards.table.columns
    )


def build_recommendation_cards(recommendations: DataFrame, cards: Lookup) -> DataFrame:
    """Return one card per user and distinct known movie. ``slot`` is its first list position."""
    # Repartition because cards are about 100x the size of the lists, too much for a task per split.
    repartitioned = recommendations.repartition(
        parallelism(recommendations.sparkSession), "user_id"
    )
    slots = repartitioned.selectExpr(
        "*", "explode(array_distinct(rec)) AS movie_id"
    ).selectExpr("user_id", "movie_id", "int(array_position(rec, movie_id)) AS slot")
    return cards.join(slots).selectExpr("user_id", "* EXCEPT (user_id)")


def count_daily_outcomes(
    requests: DataFrame, recommendation_lookup: Lookup
) -> DataFrame:
    """Count requests by day and outcome: personalized, or the reason for the fallback."""
    outcome = first_failure(
        "personal", unknown_name="user_id IS NULL", no_list="pool IS NULL"
    )
    return (
        recommendation_lookup.join(requests, "left")
        .groupBy(*named_columns(day=utc_day("ts"), outcome=outcome))
        .agg(*named_columns(requests="count(*)", names="count(DISTINCT user_name)"))
        .selectExpr("*", "requests / sum(requests) OVER (PARTITION BY day) AS share")
    )


def get_rating_histories(
    requests: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return (user_name, rating_id, title, rating) for every rating by the requested users."""
    requested_users, titles = run_concurrently(
        requests.sparkSession,
        lambda: resolve_requested_users(requests, users),
        lambda: Lookup.of(movies.select("movie_id", "title"), "movie_id"),
    )
    return titles.join(requested_users.join(ratings)).selectExpr(
        "user_name", "rating_id", "title", f"{finite_or_null('rating')} AS rating"
    )


class _ColdStartPool:
    """Top-rated movies sorted by id, inlined as a literal if small or else kept as a DataFrame."""

    def __init__(self, movies: DataFrame):
        self._ids = sorted(row.movie_id for row in movies.take(INLINE_POOL + 1))
        self._table, self.size = None, len(self._ids)
        if self.size > INLINE_POOL:
            self._table, self.size = add_row_numbers(movies, ["movie_id"])

    def with_page(self, samples: DataFrame) -> DataFrame:
        """Add ``cold_page``, the movies indexed by ``places``, for requests without a ``pool``."""
        if self._table is None:
            ids = constant_array(self._ids, "bigint")
            return samples.selectExpr(
                "*", f"transform(places, at -> get({ids}, at)) AS cold_page"
            )
        pages = (
            samples.filter("pool IS NULL")
            .selectExpr("request_id", "posexplode(places) AS (slot, place)")
            .join(self._table.selectExpr("number - 1 AS place", "movie_id"), "place")
            .groupBy("request_id")
            .agg(
                *named_columns(
                    cold_page="sort_array(collect_list(struct(slot, movie_id))).movie_id"
                )
            )
        )
        return samples.join(pages, "request_id", "left")
