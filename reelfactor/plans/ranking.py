"""Jobs that use the rating model to rank movies per user, users per movie and similar movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.operators import ranking
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.matching import ranked_pairs
from reelfactor.operators.scoring import user_profiles
from reelfactor.operators.tile_search import Probing
from reelfactor.policy import TOP_MOVIES_LIMIT, LIST_SIZE, PAGE_SIZE
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Store
from reelfactor.steps.views import rankings, read_rating_tables
from reelfactor.tasks import run_concurrently


def top_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = TOP_MOVIES_LIMIT,
) -> DataFrame:
    """Rank the top movies for each user in the refresh queue, and flag those already seen.

    The unseen movies form the pool from which the user's recommendations are sampled.
    """
    store = Store(spark, data_dir, store_dir)
    queue_entries = store.backlog("refresh_queue").rows
    queued_users, model = run_concurrently(
        spark,
        lambda: Lookup.of(queue_entries.select("user_id").distinct(), "user_id"),
        lambda: load_current_model(store),
    )
    top_movies = rankings(store, model, queued_users, limit)
    top_movies = top_movies.selectExpr(
        "user_id", "ids", "scores", "array_intersect(ids, seen) AS seen"
    )
    return ranked_pairs(top_movies, "movie_id").selectExpr(
        "user_id",
        "movie_id",
        "rank",
        "score",
        "array_contains(seen, movie_id) AS is_seen",
    )


def approx_top_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = TOP_MOVIES_LIMIT,
    probing: Probing = Probing(),
) -> DataFrame:
    """Find each user's approximate top movies, scoring only a fraction of the catalog.

    Candidates are clustered once, and only the most promising clusters are probed for each user.
    """
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store)
    profiles = user_profiles(store.read("users"), model)
    top_movies = ranking.rank_top_movies(
        profiles, store.read("movies"), model, limit, probing
    )
    return top_movies.selectExpr(
        "user_id", "size(ids) AS list_size", "ids AS movie_ids"
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = TOP_MOVIES_LIMIT,
) -> DataFrame:
    """Measure how many of each user's liked movies rank in their top ``limit``."""
    store = Store(spark, data_dir, store_dir)
    return ranking.compute_ranking_metrics(
        *read_rating_tables(store), load_current_model(store), limit
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Find each movie's nearest neighbors among the candidates, according to the model."""
    store = Store(spark, data_dir, store_dir)
    return ranking.find_nearest_movies(
        store.read("movies"), load_current_model(store), limit
    )


def movie_audience(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = LIST_SIZE,
) -> DataFrame:
    """Find each candidate movie's top users by predicted rating, excluding those who have seen it."""
    store = Store(spark, data_dir, store_dir)
    tables = map(store.read, ("users", "movies", "seen_lists"))
    return ranking.rank_top_users(*tables, load_current_model(store), limit)
