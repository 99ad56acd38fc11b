"""Feature encoding: assign feature positions to raw movie attributes and to users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.ordering import add_row_numbers

# Maps each single-valued movie feature kind to its source expression.
_ATTRIBUTE_EXPRS = {
    "movie": "string(movie_id)",
    "director": "director_name",
    "actor_1": "actor_1_name",
    "actor_2": "actor_2_name",
    "country": "country",
}
_FEATURE_EXPR = "concat(kind, ':', name) AS feature"


def extract_movie_attributes(movies: DataFrame) -> DataFrame:
    """Return (movie_id, kind, name) for each distinct feature of each movie.

    Names are trimmed, and null or empty names are dropped.
    """

    def build_feature_expr(kind: str, name_expr: str) -> str:
        return f"named_struct('kind', '{kind}', 'name', trim({name_expr}))"

    scalar_exprs = ", ".join(
        build_feature_expr(kind, column) for kind, column in _ATTRIBUTE_EXPRS.items()
    )
    genres_expr = f"transform(split(coalesce(genres, ''), '[|]'), genre -> {build_feature_expr('genre', 'genre')})"
    features_expr = (
        f"inline(concat(array({scalar_exprs}), array_distinct({genres_expr})))"
    )
    return movies.selectExpr("movie_id", features_expr).filter("name != ''")


def feature_dictionary(
    attributes: DataFrame, users: DataFrame
) -> tuple[DataFrame, int]:
    """Return the (kind, name, pos) dictionary, indexed from 0 with users last, and its size."""
    user_features = users.selectExpr("'user' AS kind", "string(user_id) AS name")
    features = attributes.select("kind", "name").union(user_features).distinct()
    numbered_features, num_features = add_row_numbers(
        features, ["kind = 'user'", "kind", "name"]
    )
    return (
        numbered_features.selectExpr("kind", "name", "number - 1 AS pos"),
        num_features,
    )


def lookup_feature_positions(attributes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return (movie_id, pos) for each movie attribute found in the dictionary."""
    feature_positions = dictionary.filter("kind != 'user'").selectExpr(
        _FEATURE_EXPR, "pos"
    )
    movie_features = attributes.selectExpr("movie_id", _FEATURE_EXPR)
    return (
        Lookup.of(feature_positions, "feature")
        .join(movie_features)
        .select("movie_id", "pos")
    )


def user_positions(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter("kind = 'user'").selectExpr(
        "try_cast(name AS bigint) user_id", "pos"
    )


def encode_movies(movies: DataFrame, positions: DataFrame) -> DataFrame:
    """Rebuild the catalog's ``pos`` and ``val`` strings from (movie_id, pos) rows."""
    encoded_columns = named_columns(
        pos="array_join(cast(sort_array(collect_list(pos)) AS array<string>), ' ')",
        val="array_join(array_repeat('1', int(count(*))), ' ')",
    )
    return movies.drop("pos", "val").join(
        positions.groupBy("movie_id").agg(*encoded_columns), "movie_id"
    )


def encode_users(users: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each distinct (user_id, user_name) with its newly encoded ``pos`` and ``val``."""
    distinct_users = users.select("user_id", "user_name").distinct()
    return distinct_users.join(user_positions(dictionary), "user_id").selectExpr(
        "*", "1D AS val"
    )


def compute_feature_usage(dictionary: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each feature's example count and mean label to the dictionary."""
    grouped_by_pos = examples.selectExpr("explode(pos) AS pos", "label").groupBy("pos")
    usage = grouped_by_pos.agg(
        *named_columns(examples="count(*)", mean_label="avg(label)")
    )
    return dictionary.join(usage, "pos", "left").selectExpr(
        "kind", "name", "pos", "coalesce(examples, 0) AS examples", "mean_label"
    )
