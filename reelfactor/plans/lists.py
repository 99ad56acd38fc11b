"""Jobs that maintain the stored recommendation lists.

``run_id`` seeds the sampling. A refresh also includes the store version in the seed, so lists vary
between refreshes, while a restarted refresh produces the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.randomness import derive_seed
from reelfactor.operators import ranking
from reelfactor.operators.catalog import known_movies
from reelfactor.operators.diagnostics import compute_movie_exposure
from reelfactor.operators.seen import explode_seen_lists
from reelfactor.operators.serving import clean_recommendations
from reelfactor.operators.users import get_user_features
from reelfactor.policy import PAGE_SIZE
from reelfactor.scratch import materialize
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Append, Replace, Store, Upsert
from reelfactor.steps.refresh import read_latest_lists, refresh_from_queue
from reelfactor.steps.views import rankings


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str = "manual",
) -> DataFrame:
    """Sample 40 unseen movies from each queued user's top 350, and return all stored lists.

    ``refreshed`` flags the users in the latest refresh; other lists are unchanged. Queued ids that
    cannot be ranked are written to ``unrefreshed_users`` and stay queued for a later refresh.
    """
    store = Store(spark, data_dir, store_dir)
    refresh_from_queue(store, run_id)
    refreshed = read_latest_lists(store).select("user_id", "pool_size")
    recs = store.read("recommendations").join(refreshed, "user_id", "left")
    return recs.selectExpr(
        "user_id",
        "pool_size IS NOT NULL AS refreshed",
        "pool_size",
        "coalesce(array_size(rec), 0) AS rec_size",
        "rec",
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str = "manual",
) -> DataFrame:
    """Overwrite ``recommendations`` with new lists for all users in the model.

    Also returns each user's cutoff score and top unseen movie.
    """
    store = Store(spark, data_dir, store_dir)
    top_movies = rankings(store, load_current_model(store))
    recs = ranking.sample_recommendations(
        top_movies, derive_seed("lists", run_id)
    ).selectExpr(
        "user_id",
        "try_element_at(scores, -1) AS cutoff_score",
        "size(pool) AS pool_size",
        "get(pool, 0) AS best_movie_id",
        "size(rec) AS rec_size",
        "rec",
    )
    recs = materialize(recs)
    store.commit(
        f"rebuild {run_id}", Replace("recommendations", recs.select("user_id", "rec"))
    )
    return recs


def refresh_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the refresh queue by user, and report which users can be refreshed."""
    store = Store(spark, data_dir, store_dir)
    backlog = store.backlog("refresh_queue")
    queued = ranking.compact_queue(backlog.rows)
    queued = materialize(
        ranking.add_queue_status(queued, store.read("users"), load_current_model(store))
    )
    store.commit(
        "compact queue",
        backlog,
        Append("refresh_queue", queued.select("user_id", "pos")),
    )
    return queued


def prune_stale_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove seen or rated movies from each user's recommendations, without re-ranking.

    Registered users left with less than a full page are queued for a refresh if not already queued.
    """
    store = Store(spark, data_dir, store_dir)
    rated = store.read("ratings").select("user_id", "movie_id")
    watched = explode_seen_lists(store.read("seen_lists")).union(rated)
    recs = clean_recommendations(
        store.read("recommendations"), known_movies(store.read("movies")), watched
    )
    pruned = materialize(
        recs.selectExpr(
            "user_id",
            "pool AS rec",
            "coalesce(array_size(rec), 0) - size(pool) AS removed",
            f"size(pool) < {PAGE_SIZE} AS needs_refresh",
            "rec IS NULL AS was_null",
        )
    )
    users_to_enqueue = (
        get_user_features(store.read("users"))
        .join(pruned.filter("needs_refresh"), "user_id", "left_semi")
        .join(
            ranking.compact_queue(store.backlog("refresh_queue").rows),
            "user_id",
            "left_anti",
        )
    )
    store.commit(
        "prune lists",
        Upsert(
            "recommendations",
            pruned.filter("removed > 0 OR was_null").select("user_id", "rec"),
        ),
        Append("refresh_queue", users_to_enqueue.select("user_id", "pos")),
    )
    return pruned.drop("was_null")


def recommendation_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report catalog coverage: each movie's exposure in the stored lists, and its popularity."""
    store = Store(spark, data_dir, store_dir)
    return compute_movie_exposure(
        *map(store.read, ("recommendations", "movies", "ratings"))
    )
