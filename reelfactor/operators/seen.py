"""Build and merge the sets of movies that users have seen.

Ids are aggregated with ``collect_set``, which deduplicates before the shuffle. Each task emits one
id per distinct movie for a user, regardless of how many rows that user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns


def explode_seen_lists(seen_lists: DataFrame) -> DataFrame:
    """Explode to (user_id, movie_id), keeping duplicates. An empty list yields a null movie_id."""
    return seen_lists.selectExpr("user_id", "explode_outer(seen) AS movie_id")


def collect_seen_sets(pairs: DataFrame) -> DataFrame:
    """Return one row (user_id, seen) per user, with distinct ids in ascending order."""
    return pairs.groupBy("user_id").agg(
        *named_columns(seen="sort_array(collect_set(movie_id))")
    )


def with_seen(df: DataFrame, seen_sets: DataFrame) -> DataFrame:
    """Add ``seen`` to a DataFrame with one row per user, defaulting to an empty array."""
    return df.join(seen_sets, "user_id", "left").selectExpr(
        "* EXCEPT (seen)", "coalesce(seen, array()) AS seen"
    )


def merge_seen(seen_lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Merge rated movies into the seen lists. For each user in either table, return the merged
    ``seen`` set, the newly ``added`` ids and the number of ``ratings``."""
    pairs = explode_seen_lists(seen_lists).selectExpr("*", "true AS known")
    pairs = pairs.union(ratings.selectExpr("user_id", "movie_id", "false"))
    return pairs.groupBy("user_id").agg(
        *named_columns(
            seen="sort_array(collect_set(movie_id))",
            added="array_except(collect_set(movie_id), collect_set(if(known, movie_id, NULL)))",
            ratings="count_if(NOT known)",
        )
    )
