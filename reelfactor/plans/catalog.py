"""Jobs for the movie catalog and the feature space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.losses import SQUARED
from reelfactor.operators import encoding
from reelfactor.operators.catalog import (
    find_invalid_movies,
    parse_features,
    reviewed_above,
    build_title_index,
)
from reelfactor.operators.examples import examples_from_ratings, build_training_set
from reelfactor.operators.users import summarize_feature_coverage
from reelfactor.policy import CANDIDATE_SCORE_THRESHOLD, COLD_START_SCORE_THRESHOLD
from reelfactor.scratch import materialize
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import MetadataEntry, Replace, Store
from reelfactor.steps.fitting import rejected_ratings
from reelfactor.steps.ingest import NEXT_FREE_POSITION
from reelfactor.steps.views import read_rating_tables
from reelfactor.tasks import run_concurrently


def catalog_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the catalog's feature strings into arrays, and flag candidate and cold-start movies.

    Writes ``typed_catalog``, and ``rejected_movies`` with the text that could not be parsed.
    """
    store = Store(spark, data_dir, store_dir)
    movies = store.read("movies")
    typed_df = parse_features(movies).selectExpr(
        "movie_id",
        "usable",
        "pos",
        "val",
        f"usable AND {reviewed_above(CANDIDATE_SCORE_THRESHOLD)} AS is_candidate",
        f"{reviewed_above(COLD_START_SCORE_THRESHOLD)} AS is_cold_start",
    )
    invalid_df = find_invalid_movies(movies)
    store.commit(
        "catalog",
        Replace("typed_catalog", typed_df),
        Replace("rejected_movies", invalid_df),
    )
    return store.read("typed_catalog")


def title_list(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the titles shown in the rating form, each with the movie it resolves to.

    Overwrites ``titles``. A title is ``rateable`` if its movie's features can be parsed.
    """
    store = Store(spark, data_dir, store_dir)
    titles = build_title_index(store.read("movies"))
    titles = titles.selectExpr("title", "movie_id", "entries", "usable AS rateable")
    store.commit("titles", Replace("titles", titles))
    return store.read("titles")


def build_feature_space(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode a raw catalog, its users and their ratings in a new feature space.

    On new data, run this job first and ``bootstrap_recommender`` second. It overwrites the store's
    ``movies`` and ``users`` with encoded versions, which invalidates existing models and queued
    examples. Also writes ``feature_dictionary``, the training set ``encoded_examples`` and
    ``rejected_ratings``. Returns each feature with its position and its usage in the ratings.
    """
    store = Store(spark, data_dir, store_dir)
    ratings, users, movies = read_rating_tables(store)
    attributes = encoding.extract_movie_attributes(movies)
    dictionary, width = encoding.feature_dictionary(attributes, users)
    positions = encoding.lookup_feature_positions(attributes, dictionary)
    users, movies = run_concurrently(
        spark,
        partial(materialize, encoding.encode_users(users, dictionary)),
        partial(materialize, encoding.encode_movies(movies, positions)),
    )
    validated_df, (next_free,) = run_concurrently(
        spark,
        lambda: examples_from_ratings(ratings, users, movies),
        users.selectExpr(f"greatest({width}L, max(user_id) + 1)").first,
    )
    store.commit(
        "build feature space",
        Replace("feature_dictionary", dictionary),
        Replace("movies", movies),
        Replace("users", users),
        MetadataEntry(NEXT_FREE_POSITION, next_free),
        Replace("encoded_examples", build_training_set(validated_df, SQUARED)),
        rejected_ratings(validated_df),
    )
    return encoding.compute_feature_usage(
        store.read("feature_dictionary"), store.read("encoded_examples")
    )


def feature_count(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the size of the feature space and how many positions the rating model is missing."""
    store = Store(spark, data_dir, store_dir)
    return summarize_feature_coverage(
        store.read("users"), store.read("movies"), load_current_model(store)
    )
