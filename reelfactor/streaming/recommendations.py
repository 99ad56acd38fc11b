"""Streaming jobs that refresh and serve recommendations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.operators.lookup import filter_new_rows
from reelfactor.operators.serving import get_route_requests
from reelfactor.sources.store import Append, Change, Store
from reelfactor.steps.ingest import ingest
from reelfactor.steps.refresh import refresh, refresh_from_queue, refreshed_lists
from reelfactor.steps.retrain import retrain_from_queue
from reelfactor.steps.views import get_responses
from reelfactor.streaming.batches import run_batch

_RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, source string, pool_size int, movie_ids array<bigint>,"
    " batch_id bigint"
)


def refresh_on_markers(store: Store, markers: DataFrame) -> DataFrame:
    """Refresh a user's recommendations as soon as their refresh marker arrives, instead of daily.

    Returns each refreshed user's latest recommendations and marker count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Change]:
        changes, _ = refresh(store, batch_df, f"batch-{batch_id}")
        return changes

    run_batch(store, "refresh", markers, process_batch)
    history = refreshed_lists(store).groupBy("user_id")
    history = history.agg(
        *named_columns(markers="sum(markers)", pool_size="max_by(pool_size, version)")
    )
    return history.join(store.read("recommendations"), "user_id").selectExpr(
        "user_id", "markers", "pool_size", "size(rec) AS rec_size", "rec"
    )


def serve_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Serve each recommendation request exactly once and return all responses so far."""
    run_batch(
        store,
        "serve",
        requests.filter("route = 'show'"),
        partial(_serve_new_requests, store),
    )
    return store.read("live_answers", _RESPONSE_SCHEMA).drop("batch_id")


def run_closed_loop(store: Store, requests: DataFrame) -> DataFrame:
    """Run the end-to-end pipeline on the request stream and return all responses so far.

    Each batch ingests ratings, retrains the model and refreshes recommendations before serving
    requests, so a personalized response never includes a movie that the user has just rated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Change]:
        store.commit(f"ingest batch {batch_id}", *ingest(store, batch_df))
        retrain_from_queue(store, f"batch-{batch_id}")
        refresh_from_queue(store, f"batch-{batch_id}")
        return _serve_new_requests(store, batch_df, batch_id)

    run_batch(
        store,
        "closed_loop",
        requests.filter("route IN ('new_rating', 'show')"),
        process_batch,
    )
    return store.read("live_answers", _RESPONSE_SCHEMA)


def _serve_new_requests(store: Store, rows: DataFrame, batch_id: int) -> list[Change]:
    """Build an append to ``live_answers`` with a response for each request not yet served.

    Duplicates can arrive arbitrarily late, so no watermark could bound streaming deduplication
    state. Requests are deduplicated against the table instead.
    """
    pending_requests = get_route_requests(rows, "show")
    if store.has_written("live_answers"):
        pending_requests = filter_new_rows(
            pending_requests, store.read("live_answers"), "request_id"
        )
    responses = get_responses(store, pending_requests).selectExpr(
        "*", f"{batch_id}L AS batch_id"
    )
    return [Append("live_answers", responses)]
