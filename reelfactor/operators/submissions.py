"""Validate form submissions and ingest them as ratings by registered users."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure
from reelfactor.functions.numbers import parse_number
from reelfactor.operators.catalog import build_title_index
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.ordering import add_row_numbers
from reelfactor.operators.users import (
    register,
    resolve_requested_users,
    get_user_features,
)
from reelfactor.scratch import materialize
from reelfactor.tasks import run_concurrently

IS_ACCEPTED = "status = 'accepted'"


class SubmissionLookups(NamedTuple):
    """Lookups that resolve submitted titles to movies and submitted names to users."""

    titles: Lookup
    names: Lookup

    @classmethod
    def of(
        cls, submissions: DataFrame, users: DataFrame, movies: DataFrame
    ) -> SubmissionLookups:
        """Build lookups for all titles and for the user names in ``submissions``."""

        def build_name_lookup() -> Lookup:
            requested_users = resolve_requested_users(submissions, users)
            features = get_user_features(requested_users.join(users, "left_semi"))
            features = features.toDF("user_id", "user_pos", "user_val")
            return Lookup.of(requested_users.join(features), "user_name")

        titles = build_title_index(movies).drop("entries")
        return cls(
            *run_concurrently(
                users.sparkSession,
                lambda: Lookup.of(titles, "title"),
                build_name_lookup,
            )
        )


class IngestionResult(NamedTuple):
    """Ingestion output. ``ratings`` has a row per accepted submission, sequenced by ``number``."""

    ratings: DataFrame
    accepted: int
    new_users: DataFrame
    registered: int


def filter_rating_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that submit a rating. Duplicate deliveries are kept."""
    return requests.filter("route = 'new_rating'")


def validate_submissions(
    submissions: DataFrame, lookups: SubmissionLookups
) -> DataFrame:
    """Add ``status``, the parsed rating as ``stars``, the movie and, if registered, the user.

    Ratings are not range-checked because the form sets no upper limit.
    """
    status = first_failure(
        "accepted",
        no_name="user_name IS NULL",
        bad_rating="stars IS NULL",
        unknown_title="movie_id IS NULL",
        bad_movie="NOT usable",
    )
    parsed = submissions.selectExpr("*", f"{parse_number('rating')} AS stars")
    movies = lookups.titles.select("title", "movie_id", "usable")
    resolved = movies.join(lookups.names.join(parsed, "left"), "left")
    return resolved.selectExpr("*", f"{status} AS status")


def get_unregistered_submissions(validated: DataFrame) -> DataFrame:
    """Return accepted submissions from unregistered users. Rejected ones never create a user."""
    return validated.filter(f"{IS_ACCEPTED} AND user_id IS NULL")


def ingest_submissions(
    validated: DataFrame, lookups: SubmissionLookups, next_free_id: int
) -> IngestionResult:
    """Register new users and enrich each accepted submission with its user id and features."""

    def register_new_users() -> Lookup:
        return Lookup.of(
            register(get_unregistered_submissions(validated), next_free_id)[0],
            "user_name",
        )

    new_users, (numbered, accepted_count) = run_concurrently(
        validated.sparkSession,
        register_new_users,
        lambda: add_row_numbers(
            validated.filter(IS_ACCEPTED).drop("title", "rating"), ["ts", "request_id"]
        ),
    )
    # Features dominate the row size, so join them only after the shuffles.
    features = lookups.titles.select("movie_id", "pos", "val")
    new_ids = new_users.select("user_name", "user_id AS new_id")
    ratings = features.join(new_ids.join(numbered, "left")).selectExpr(
        "request_id",
        "number",
        "ts",
        "user_name",
        "coalesce(user_id, new_id) AS user_id",
        "coalesce(user_pos, new_id) AS user_pos",
        "movie_id",
        "stars AS rating",
        "concat(pos, array(coalesce(user_pos, new_id))) AS pos",
        "concat(val, array(coalesce(user_val, 1D))) AS val",
    )
    return IngestionResult(
        materialize(ratings), accepted_count, new_users.table, new_users.rows
    )
