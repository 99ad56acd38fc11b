"""User registration, name resolution, and the feature space shared by users and movies.

Past registrations ran without a lock, so the users table contains duplicate ids and names.
Deduplication always keeps the lowest id per name and the lowest feature per id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.operators.catalog import usable_movies
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.model import Model
from reelfactor.operators.ordering import add_row_numbers


class FeatureSpace(NamedTuple):
    """A new user's id is also their position, so ``next_free`` exceeds every id and position in use."""

    width: int
    next_free: int


def get_user_features(users: DataFrame) -> DataFrame:
    """Return one row (user_id, pos, val) per user."""
    deduplicated_df = users.groupBy("user_id").agg(
        *named_columns(feature="min(struct(pos, val))")
    )
    return deduplicated_df.select("user_id", "feature.*")


def resolve_user_names(users: DataFrame) -> DataFrame:
    """Return (user_name, user_id), mapping each exact name to its lowest user id."""
    named_users_df = users.filter("user_name IS NOT NULL")
    return named_users_df.groupBy("user_name").agg(
        *named_columns(user_id="min(user_id)")
    )


def resolve_requested_users(requests: DataFrame, users: DataFrame) -> Lookup:
    """Apply :func:`resolve_user_names` to the names in ``requests``, returning a lookup by user id.

    Only the matching users are shuffled.
    """
    requested_names = Lookup.of(requests.select("user_name").distinct(), "user_name")
    return Lookup.of(
        resolve_user_names(requested_names.join(users, "left_semi")), "user_id"
    )


def build_user_directory(users: DataFrame) -> DataFrame:
    """Return (user_id, user_name, pos, val): the resolved user and feature for each name."""
    return resolve_user_names(users).join(get_user_features(users), "user_id")


def get_used_positions(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every ``pos`` used by a user or a usable movie, including duplicates."""
    return users.select("pos").union(usable_movies(movies).selectExpr("explode(pos)"))


def compute_feature_space(users: DataFrame, movies: DataFrame) -> FeatureSpace:
    movie_max_pos_df = usable_movies(movies).selectExpr("array_max(pos)", "NULL")
    width = "coalesce(max(pos) + 1, 0)"
    bounds_df = users.select("pos", "user_id").union(movie_max_pos_df)
    bounds_df = bounds_df.agg(
        *named_columns(width=width, next_free=f"greatest({width}, max(user_id) + 1)")
    )
    return FeatureSpace(*bounds_df.first())


def summarize_feature_coverage(
    users: DataFrame, movies: DataFrame, model: Model
) -> DataFrame:
    """Return one row counting the positions in use and those missing from the model."""
    positions_df = (
        usable_movies(movies)
        .selectExpr("explode(pos) AS pos", "'movie' AS holder")
        .union(users.selectExpr("pos", "'user'"))
        .union(model.weights.selectExpr("pos", "'model'"))
    )
    source_flags = {
        f"in_{source}": f"any(holder = '{source}')"
        for source in ("movie", "user", "model")
    }
    in_use_df = (
        positions_df.groupBy("pos")
        .agg(*named_columns(**source_flags))
        .filter("in_movie OR in_user")
    )
    return in_use_df.selectExpr(
        "coalesce(max(pos) + 1, 0) AS width",
        "count_if(in_movie) AS movie_positions",
        "count_if(in_user) AS user_positions",
        f"{model.width}L AS model_width",
        "count_if(NOT in_model) AS missing_positions",
    )


def register(unregistered_df: DataFrame, next_free: int) -> tuple[DataFrame, int]:
    """Return new user rows for the names in ``unregistered_df``, and the row count.

    ``unregistered_df`` has one (user_name, ts, request_id) row per submission. Names get consecutive
    ids from ``next_free`` in order of first submission, as if they had registered sequentially.
    """
    earliest_df = unregistered_df.groupBy("user_name").agg(
        *named_columns(arrival="min(struct(ts, request_id))")
    )
    numbered_df, count = add_row_numbers(
        earliest_df.select("user_name", "arrival.*"), ["ts", "request_id"]
    )
    id_expr = f"{next_free}L + number - 1"
    new_users_df = numbered_df.selectExpr(
        f"{id_expr} AS user_id", "user_name", f"{id_expr} AS pos", "1D AS val"
    )
    return new_users_df, count
