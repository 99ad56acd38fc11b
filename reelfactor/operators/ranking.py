"""Rank movies for users and sample recommendation lists from the rankings."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.features import dot, vector
from reelfactor.functions.numbers import constant_array, double, is_finite
from reelfactor.functions.randomness import sample_indices
from reelfactor.operators.catalog import candidate_ids, candidates, usable_movies
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.matching import best_matches, ranked_pairs
from reelfactor.operators.model import Model
from reelfactor.operators.scoring import movie_profiles, user_profiles
from reelfactor.operators.seen import explode_seen_lists, collect_seen_sets, with_seen
from reelfactor.operators.tile_search import Probing
from reelfactor.operators.users import get_user_features
from reelfactor.policy import TOP_MOVIES_LIMIT, LIKED_RATING_THRESHOLD, LIST_SIZE
from reelfactor.tasks import run_concurrently


def compact_queue(markers: DataFrame) -> DataFrame:
    """Deduplicate the refresh queue to one row (user_id, pos, markers) per user."""
    return markers.groupBy("user_id").agg(
        *named_columns(pos="min(pos)", markers="count(*)")
    )


def add_queue_status(queue: DataFrame, users: DataFrame, model: Model) -> DataFrame:
    """Add ``status`` to a compacted queue: 'ready', or the reason the user cannot be ranked."""
    known_users = model.lookup.join(get_user_features(users), "left")
    known_users = known_users.selectExpr("user_id", "w IS NOT NULL AS in_model")
    status = first_failure(
        "ready", unknown_user="in_model IS NULL", not_in_model="NOT in_model"
    )
    return queue.join(known_users, "user_id", "left").selectExpr(
        "* EXCEPT (in_model)", f"{status} AS status"
    )


def build_user_profiles(
    users: DataFrame,
    seen_lists: DataFrame,
    candidate_lookup: Lookup,
    model: Model,
    only: Lookup | None = None,
) -> DataFrame:
    """Build the profile and seen set of each user in the model, optionally filtered to ``only``.

    Seen sets keep only ids in ``candidate_lookup``, so their size is bounded by the catalog
    regardless of history length.
    """
    if only is not None:
        users = only.join(users, "left_semi")
        seen_lists = only.join(seen_lists, "left_semi")
    seen_sets = collect_seen_sets(
        candidate_lookup.join(explode_seen_lists(seen_lists), "left_semi")
    )
    return with_seen(user_profiles(users, model), seen_sets)


def rank_top_movies(
    profiles: DataFrame,
    movies: DataFrame,
    model: Model,
    limit: int = TOP_MOVIES_LIMIT,
    probing: Probing | None = None,
) -> DataFrame:
    """Return the ``ids`` and ``scores`` of the top candidate movies for each user profile."""
    user_lookup, movie_lookup = run_concurrently(
        profiles.sparkSession,
        lambda: Lookup.of(profiles, "user_id"),
        lambda: _build_candidate_profiles(movies, model),
    )
    return best_matches(user_lookup, movie_lookup, model.k, limit, probing)


def sample_recommendations(
    top_movies: DataFrame, seed: int, size: int = LIST_SIZE
) -> DataFrame:
    """Add ``pool``, the top movies not in ``seen``, and a sample ``rec`` with its ``rec_scores``.

    The ranking is truncated before seen movies are removed and is not backfilled, so a user who
    has seen nearly all of their top movies gets a shorter list rather than lower-ranked movies.
    """
    indices = sample_indices("size(pool)", size, "user_id", seed)
    # A movie's index in ``ids`` exceeds its index in ``pool`` by at most the number of removed ids.
    offset = "array_position(slice(ids, place + 1, size(ids) - size(pool) + 1), pool[place]) - 1"
    return (
        top_movies.selectExpr("*", "array_except(ids, seen) AS pool")
        .selectExpr("*", f"{indices} AS places")
        .selectExpr(
            "* EXCEPT (places)",
            "transform(places, place -> pool[place]) AS rec",
            f"transform(places, place -> scores[place + int({offset})]) AS rec_scores",
        )
    )


def compute_ranking_metrics(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    model: Model,
    limit: int = TOP_MOVIES_LIMIT,
) -> DataFrame:
    """Compute recall and NDCG at ``limit`` per user, treating liked candidates as relevant."""
    movie_lookup = _build_candidate_profiles(movies, model)
    likes = ratings.filter(
        f"{is_finite('rating')} AND rating >= {LIKED_RATING_THRESHOLD}"
    )
    likes = movie_lookup.join(likes, "left_semi").groupBy("user_id")
    likes = likes.agg(*named_columns(likes="collect_set(movie_id)"))
    user_lookup = Lookup.of(
        user_profiles(users, model).join(likes, "user_id"), "user_id"
    )
    top_movies = best_matches(user_lookup, movie_lookup, model.k, limit)
    ranks = top_movies.selectExpr(
        "user_id", "ids", "explode(likes) AS movie_id"
    ).selectExpr("user_id", "int(array_position(ids, movie_id)) AS rank")
    ideal_dcg_values = accumulate(
        1 / math.log2(rank + 1) for rank in range(1, limit + 1)
    )
    ideal_dcg = f"{constant_array(ideal_dcg_values, 'double')}[int(least(count(*), {limit})) - 1]"
    return ranks.groupBy("user_id").agg(
        *named_columns(
            liked="count(*)",
            hits="count_if(rank > 0)",
            best_rank="min(nullif(rank, 0))",
            recall="count_if(rank > 0) / count(*)",
            ndcg=f"sum(if(rank > 0, 1 / log2(rank + 1), 0D)) / {ideal_dcg}",
        )
    )


def find_nearest_movies(movies: DataFrame, model: Model, limit: int) -> DataFrame:
    """Return each movie's most similar candidates as (movie_id, similar_movie_id, rank, cosine)."""

    def build_unit_vectors(features: DataFrame) -> DataFrame:
        norm = f"sqrt({dot('vector', 'vector', model.k)}) AS length"
        profiles = (
            movie_profiles(features, model).selectExpr("*", norm).filter("length > 0")
        )
        unit_vector = vector(model.k, lambda index: f"vector[{index}] / length")
        return profiles.selectExpr("movie_id", "0D AS bias", f"{unit_vector} AS vector")

    exclude_self = "array(movie_id) AS barred"
    movie_lookup, candidate_lookup = run_concurrently(
        movies.sparkSession,
        lambda: Lookup.of(build_unit_vectors(usable_movies(movies)), "movie_id"),
        lambda: Lookup.of(
            build_unit_vectors(candidates(movies)).selectExpr("*", exclude_self),
            "movie_id",
        ),
    )
    pairs = ranked_pairs(
        best_matches(movie_lookup, candidate_lookup, model.k, limit), "similar_movie_id"
    )
    return pairs.withColumnRenamed("score", "cosine")


def rank_top_users(
    users: DataFrame, movies: DataFrame, seen_lists: DataFrame, model: Model, limit: int
) -> DataFrame:
    """Rank the top users for each candidate movie, excluding those who have seen it.

    Returns (movie_id, user_id, rank, score).
    """

    def build_user_lookup() -> Lookup:
        profiles = build_user_profiles(
            users, seen_lists, candidate_ids(movies), model
        ).drop("pos")
        return Lookup.of(profiles.withColumnRenamed("seen", "barred"), "user_id")

    movie_lookup, user_lookup = run_concurrently(
        movies.sparkSession,
        lambda: _build_candidate_profiles(movies, model),
        build_user_lookup,
    )
    return ranked_pairs(
        best_matches(movie_lookup, user_lookup, model.k, limit), "user_id"
    )


def _build_candidate_profiles(movies: DataFrame, model: Model) -> Lookup:
    """Build candidate profiles with the intercept in each bias, so matching gives full scores."""
    profiles = movie_profiles(candidates(movies), model).selectExpr(
        "movie_id", f"bias + {double(model.intercept)} AS bias", "vector"
    )
    return Lookup.of(profiles, "movie_id")
