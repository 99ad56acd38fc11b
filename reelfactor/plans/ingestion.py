"""Jobs that ingest ratings and keep users and seen sets consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.operators.audit import find_inconsistencies
from reelfactor.operators.seen import merge_seen
from reelfactor.operators.submissions import (
    SubmissionLookups,
    validate_submissions,
    filter_rating_requests,
    get_unregistered_submissions,
)
from reelfactor.operators.users import build_user_directory, register
from reelfactor.scratch import materialize
from reelfactor.sources.store import Replace, Store
from reelfactor.steps import ingest, views
from reelfactor.tasks import run_concurrently


def ingest_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the rating submissions in ``web_requests`` and return the status of each.

    A single commit registers new users and, for each accepted rating, logs it, queues a training
    example, marks the movie as seen and queues a recommendation refresh. Invalid submissions go to
    ``rejected_submissions``. Submissions are never processed twice, so the job is idempotent.
    """
    store = Store(spark, data_dir, store_dir)
    store.commit("ingest", *ingest.ingest(store, store.read("web_requests")))
    accepted = ingest.accepted_submissions(store).selectExpr(
        "request_id",
        "'accepted' AS status",
        "user_id",
        "movie_id",
        "rating",
        "pos",
        "val",
    )
    rejected = ingest.rejected_submissions(store).selectExpr(
        "request_id", "reason AS status"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def register_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register new user names that have a valid submission, and return the user directory.

    ``is_new`` flags the users added by this run. Their ratings are left for ``ingest_ratings``.
    """
    store = Store(spark, data_dir, store_dir)
    users = store.read("users")
    movies = store.read("movies")
    submissions = filter_rating_requests(store.read("web_requests"))
    lookups, next_position = run_concurrently(
        spark,
        lambda: SubmissionLookups.of(submissions, users, movies),
        lambda: ingest.next_free_position(store),
    )
    validated = validate_submissions(submissions, lookups)
    new_users, count = register(get_unregistered_submissions(validated), next_position)
    if count:
        store.commit(
            "register", *ingest.registration(store, new_users, next_position, count)
        )
    columns = "user_name", "user_id", "pos", "val"
    existing_users = build_user_directory(users).selectExpr(*columns, "false AS is_new")
    return existing_users.union(new_users.selectExpr(*columns, "true"))


def merge_seen_sets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the full rating log into ``seen_lists``, producing one sorted set per user."""
    store = Store(spark, data_dir, store_dir)
    merged = merge_seen(store.read("seen_lists"), store.read("ratings")).selectExpr(
        "user_id",
        "seen",
        "bigint(size(seen)) AS seen_count",
        "bigint(size(added)) AS added",
    )
    merged = materialize(merged)
    store.commit(
        "merge seen sets", Replace("seen_lists", merged.select("user_id", "seen"))
    )
    return merged


def store_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find users with inconsistent records across tables, and write them to ``audit_findings``.

    The issue types are repeated_id, shadowed_name (a lower id has the same name), unknown_rater,
    unknown_movie, bad_rating and not_marked_seen.
    """
    store = Store(spark, data_dir, store_dir)
    findings = find_inconsistencies(
        *views.read_rating_tables(store), store.read("seen_lists")
    )
    store.commit("audit", Replace("audit_findings", findings))
    return store.read("audit_findings")
