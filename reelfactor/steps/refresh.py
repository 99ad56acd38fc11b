"""Steps that refresh stale recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions.randomness import derive_seed
from reelfactor.operators import ranking
from reelfactor.operators.catalog import candidate_ids
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Backlog, Change, MetadataEntry, Store, Upsert
from reelfactor.steps import build_log_append
from reelfactor.tasks import run_concurrently

_LAST_TWO_REFRESHES = "last_two_refreshes"
_LISTS_SCHEMA = (
    "user_id bigint, pos bigint, markers bigint, pool_size int, rec array<bigint>,"
    " scores array<double>, run_id string, version int"
)
_UNREFRESHED_SCHEMA = (
    "user_id bigint, markers bigint, status string, run_id string, version int"
)


def refresh(
    store: Store, markers: DataFrame, run_id: str
) -> tuple[list[Change], DataFrame]:
    """Sample new recommendations for each user in ``markers`` and log users who cannot be ranked.

    Returns the changes to commit and the refresh markers of the unranked users.
    """
    users, movies, seen_lists = map(store.read, ("users", "movies", "seen_lists"))
    queued_users, model, candidates = run_concurrently(
        store.spark,
        lambda: Lookup.of(ranking.compact_queue(markers).drop("pos"), "user_id"),
        lambda: load_current_model(store),
        lambda: candidate_ids(movies),
    )
    if not queued_users.rows:
        return [], markers

    def generate_recommendations() -> DataFrame:
        profiles = queued_users.join(
            ranking.build_user_profiles(
                users, seen_lists, candidates, model, only=queued_users
            )
        )
        top_movies = ranking.rank_top_movies(profiles, movies, model)
        sampled_df = ranking.sample_recommendations(
            top_movies, derive_seed("lists", run_id, store.version)
        ).selectExpr(
            "user_id",
            "pos",
            "markers",
            "size(pool) AS pool_size",
            "rec",
            "rec_scores AS scores",
        )
        return materialize(sampled_df)

    def find_unranked_users() -> Lookup:
        statuses = ranking.add_queue_status(
            queued_users.table, queued_users.join(users, "left_semi"), model
        )
        return Lookup.of(statuses.filter("status != 'ready'"), "user_id")

    recommendations, unranked_users = run_concurrently(
        store.spark, generate_recommendations, find_unranked_users
    )
    _, previous_version = store.note(_LAST_TWO_REFRESHES, (0, 0))
    changes = [
        build_log_append(store, run_id, "unrefreshed_users", unranked_users.table),
        Upsert("recommendations", recommendations.select("user_id", "rec")),
        build_log_append(store, run_id, "refreshed_lists", recommendations),
        MetadataEntry(_LAST_TWO_REFRESHES, (previous_version, store.version + 1)),
    ]
    return changes, unranked_users.join(markers, "left_semi")


def refresh_from_queue(store: Store, run_id: str) -> None:
    """Refresh the queued users' recommendations and consume their markers in the same commit.

    Markers of users who cannot be ranked stay queued and are retried when new markers arrive or
    a new model is published.
    """
    backlog = store.backlog("refresh_queue")
    if backlog.has_files or 0 < backlog.kept_at < store.written_at("rating_model"):
        store.commit(
            f"refresh {run_id}", *build_refresh_changes(store, backlog, run_id)
        )


def build_refresh_changes(store: Store, backlog: Backlog, run_id: str) -> list[Change]:
    """Build the changes that refresh recommendations and consume the processed markers."""
    changes, retry_markers = refresh(store, backlog.rows, run_id)
    return [*changes, backlog.keeping(retry_markers)]


def unrefreshed_users(store: Store) -> DataFrame:
    """Return the log of queued users who could not be ranked, with the reason in ``status``."""
    return store.read("unrefreshed_users", _UNREFRESHED_SCHEMA)


def refreshed_lists(store: Store) -> DataFrame:
    """Return the recommendation lists from all refreshes, with scores and candidate pool sizes."""
    return store.read("refreshed_lists", _LISTS_SCHEMA)


def read_latest_lists(store: Store) -> DataFrame:
    """Return the rows of :func:`refreshed_lists` from the most recent refresh."""
    _, latest_version = store.note(_LAST_TWO_REFRESHES, (0, 0))
    return refreshed_lists(store).filter(f"version = {latest_version}")


def get_latest_refresh_versions(store: Store) -> range:
    """Return the store versions whose changes were first included in the most recent refresh."""
    return range(*store.note(_LAST_TWO_REFRESHES, (0, 0)))
