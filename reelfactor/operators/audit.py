"""Consistency checks across the users table, rating log, movie catalog and seen lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.functions.numbers import is_finite
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.seen import explode_seen_lists
from reelfactor.operators.users import resolve_user_names
from reelfactor.tasks import run_concurrently

_ISSUE_COUNT_EXPRS = {
    "repeated_id": "user_rows - 1",
    "shadowed_name": "shadowed_names",
    "unknown_rater": "if(user_rows IS NULL, ratings, 0)",
    "unknown_movie": "unknown_movies",
    "bad_rating": "bad_ratings",
    "not_marked_seen": "unmarked_movies",
}


def find_inconsistencies(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, seen_lists: DataFrame
) -> DataFrame:
    """Return a (user_id, issue, cases) row for each issue that a user has at least once."""
    name_lookup, movie_lookup = run_concurrently(
        ratings.sparkSession,
        lambda: Lookup.of(
            resolve_user_names(users).toDF("user_name", "owner_id"), "user_name"
        ),
        lambda: Lookup.of(
            movies.selectExpr("movie_id", "true AS in_catalog"), "movie_id"
        ),
    )
    accounts_df = name_lookup.join(
        users.groupBy("user_id", "user_name").count(), "left"
    )
    accounts_df = accounts_df.groupBy("user_id").agg(
        *named_columns(
            user_rows="sum(count)", shadowed_names="count_if(owner_id < user_id)"
        )
    )
    counts_df = accounts_df.join(
        _aggregate_rating_issues(ratings, seen_lists, movie_lookup), "user_id", "full"
    )
    stack_args = ", ".join(
        f"'{issue}', {expr}" for issue, expr in _ISSUE_COUNT_EXPRS.items()
    )
    return counts_df.selectExpr(
        "user_id", f"stack({len(_ISSUE_COUNT_EXPRS)}, {stack_args}) AS (issue, cases)"
    ).filter("cases > 0")


def _aggregate_rating_issues(
    ratings: DataFrame, seen_lists: DataFrame, movie_lookup: Lookup
) -> DataFrame:
    """Count rating issues per user, matching ratings to seen movies in a single aggregation."""
    events_df = ratings.selectExpr(
        "user_id", "movie_id", "true AS rated", f"NOT {is_finite('rating')} AS bad"
    ).union(explode_seen_lists(seen_lists).selectExpr("*", "false", "false"))
    user_movie_df = events_df.groupBy("user_id", "movie_id").agg(
        *named_columns(
            ratings="count_if(rated)", bad="count_if(bad)", marked="any(NOT rated)"
        )
    )
    return (
        movie_lookup.join(user_movie_df.filter("ratings > 0"), "left")
        .groupBy("user_id")
        .agg(
            *named_columns(
                ratings="sum(ratings)",
                unknown_movies="sum(if(in_catalog, 0, ratings))",
                bad_ratings="sum(bad)",
                unmarked_movies="count_if(NOT marked)",
            )
        )
    )
