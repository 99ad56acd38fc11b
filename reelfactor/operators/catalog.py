"""Movie catalog operators: feature parsing, recommendation pools, titles and display cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import evaluate_once, first_failure, named_columns
from reelfactor.functions.features import well_formed
from reelfactor.functions.numbers import (
    all_finite,
    is_finite,
    finite_or_null,
    parse_numbers,
    parse_positions,
)
from reelfactor.operators.lookup import Lookup
from reelfactor.policy import CANDIDATE_SCORE_THRESHOLD, COLD_START_SCORE_THRESHOLD

_PARSED_FEATURES = evaluate_once(pos=parse_positions("pos"), val=parse_numbers("val"))

CARD_COLUMNS = {
    "title": "title",
    "genres": "genres",
    "director_name": "director_name",
    "actor1_name": "actor_1_name",
    "actor2_name": "actor_2_name",
    "country": "country",
    "review_score": finite_or_null("review_score"),
}


def reviewed_above(threshold: float) -> str:
    return f"({is_finite('review_score')} AND review_score > {threshold})"


def parse_features(movies: DataFrame) -> DataFrame:
    """Parse the ``pos`` and ``val`` strings into arrays and add a ``usable`` flag.

    A movie is usable if its parsed features are well-formed; otherwise both arrays are null.
    """
    parsed = movies.selectExpr("* EXCEPT (pos, val)", _PARSED_FEATURES)
    return parsed.selectExpr("*", f"{well_formed()} AS usable").selectExpr(
        "* EXCEPT (pos, val)",
        "if(usable, pos, NULL) AS pos",
        "if(usable, val, NULL) AS val",
    )


def find_invalid_movies(movies: DataFrame) -> DataFrame:
    """Return invalid movies with their raw feature strings and the first failure ``reason``."""
    reason = first_failure(
        "repeated_position",
        missing_text="pos_text IS NULL OR val_text IS NULL",
        bad_position="pos IS NULL",
        bad_value=f"NOT {all_finite('val')}",
        length_mismatch="array_size(pos) != array_size(val)",
    )
    parsed = movies.selectExpr(
        "movie_id", "title", "pos AS pos_text", "val AS val_text", _PARSED_FEATURES
    )
    invalid_movies = parsed.filter(f"NOT {well_formed()}")
    return invalid_movies.selectExpr("* EXCEPT (pos, val)", f"{reason} AS reason")


def usable_movies(movies: DataFrame) -> DataFrame:
    """Return (movie_id, pos, val) for movies with well-formed features."""
    return movies.selectExpr("movie_id", _PARSED_FEATURES).filter(well_formed())


def candidates(
    movies: DataFrame, threshold: float = CANDIDATE_SCORE_THRESHOLD
) -> DataFrame:
    """Return (movie_id, pos, val) for usable movies with a review score above ``threshold``."""
    return usable_movies(movies.filter(reviewed_above(threshold)))


def candidate_ids(movies: DataFrame) -> Lookup:
    """Build a lookup of all movie IDs with a review score above the candidate threshold."""
    return known_movies(movies.filter(reviewed_above(CANDIDATE_SCORE_THRESHOLD)))


def top_rated(
    movies: DataFrame, threshold: float = COLD_START_SCORE_THRESHOLD
) -> DataFrame:
    """Return movie IDs for cold-start recommendations. Valid features are not required."""
    return movies.filter(reviewed_above(threshold)).select("movie_id")


def build_title_index(movies: DataFrame) -> DataFrame:
    """Return the row count (``entries``) and the movie with the lowest ID for each exact title."""
    first_movie_expr = "min_by(struct(movie_id, usable, pos, val), movie_id)"
    return (
        parse_features(movies.filter("title IS NOT NULL"))
        .groupBy("title")
        .agg(*named_columns(entries="count(*)", movie=first_movie_expr))
        .select("title", "entries", "movie.*")
    )


def known_movies(movies: DataFrame) -> Lookup:
    return Lookup.of(movies.select("movie_id"), "movie_id")


def movie_cards(movies: DataFrame) -> Lookup:
    """Build a lookup of display metadata keyed by ``movie_id``."""
    return Lookup.of(
        movies.select("movie_id", *named_columns(**CARD_COLUMNS)), "movie_id"
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return (movie_id, genres) with deduplicated genres, or '(none)' if a movie has none."""
    genres_expr = "array_distinct(array_remove(transform(split(genres, '[|]'), g -> trim(g)), ''))"
    return movies.selectExpr(
        "movie_id",
        f"if(array_size({genres_expr}) > 0, {genres_expr}, array('(none)')) AS genres",
    )
