"""Streaming jobs that process raw rating submissions and the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.operators.submissions import filter_rating_requests
from reelfactor.scratch import materialize
from reelfactor.sources.store import Append, Change, Store, Upsert
from reelfactor.steps.ingest import accepted_submissions, ingest, raters_seen_sets
from reelfactor.streaming.batches import run_batch

_PROGRESS_SCHEMA = (
    "user_id bigint, ratings_read bigint, added bigint, seen_count bigint"
)


def ingest_submissions(store: Store, requests: DataFrame) -> DataFrame:
    """Ingest rating submissions as they arrive, deduplicating redelivered requests.

    Returns all accepted submissions so far. ``is_new`` marks users who are not in the input table.
    """
    run_batch(
        store,
        "ingest",
        filter_rating_requests(requests),
        lambda batch_df, _: ingest(store, batch_df),
    )
    return accepted_submissions(store).select(
        "request_id", "user_name", "is_new", "user_id", "movie_id", "rating"
    )


def track_seen_sets(store: Store, ratings: DataFrame) -> DataFrame:
    """Update ``seen_lists`` and append each newly seen movie to ``newly_seen`` exactly once.

    Returns per-user counts of ratings read, movies added and total movies seen.
    """

    def process_batch(batch_df: DataFrame, _: int) -> list[Change]:
        seen_sets = materialize(raters_seen_sets(store, batch_df))
        progress = seen_sets.selectExpr(
            "user_id",
            "ratings AS ratings_read",
            "bigint(size(added)) AS added",
            "bigint(size(seen)) AS seen_count",
        )
        return [
            Append(
                "newly_seen",
                seen_sets.selectExpr("user_id", "explode(added) AS movie_id"),
            ),
            Upsert(
                "seen_lists",
                seen_sets.filter("size(added) > 0").select("user_id", "seen"),
            ),
            Append("seen_progress", progress),
        ]

    run_batch(store, "seen", ratings.select("user_id", "movie_id"), process_batch)
    agg_exprs = named_columns(
        ratings_read="sum(ratings_read)",
        added="sum(added)",
        seen_count="max(seen_count)",
    )
    return (
        store.read("seen_progress", _PROGRESS_SCHEMA).groupBy("user_id").agg(*agg_exprs)
    )
