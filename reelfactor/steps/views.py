"""Derived tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions.losses import SQUARED
from reelfactor.operators.catalog import candidate_ids
from reelfactor.operators.examples import examples_from_ratings, get_rejected_rows
from reelfactor.operators.flat_layout import validate_blocks, unpack_blocks
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.model import Model
from reelfactor.operators.ranking import rank_top_movies, build_user_profiles
from reelfactor.operators.scoring import score_ratings
from reelfactor.operators.serving import build_responses
from reelfactor.policy import TOP_MOVIES_LIMIT
from reelfactor.sources.models import load_current_model
from reelfactor.sources.schemas import ARCHIVE_FACTORS
from reelfactor.sources.store import Replace, Store
from reelfactor.tasks import run_concurrently


def read_rating_tables(store: Store) -> list[DataFrame]:
    """Read the ratings, users and movies tables, in the order the operators expect."""
    return [store.read(table) for table in ("ratings", "users", "movies")]


def read_recommendation_tables(store: Store) -> list[DataFrame]:
    """Read the users, recommendations and movies tables, in the order the operators expect."""
    return [store.read(table) for table in ("users", "recommendations", "movies")]


def get_validated_ratings(store: Store) -> DataFrame:
    """Return each logged rating with its validation status and, if 'ok', its training example."""
    return examples_from_ratings(*read_rating_tables(store))


def get_scored_ratings(store: Store, model_name: str) -> DataFrame:
    """Return the logged ratings that a stored model can score, with ``label`` and ``score``."""
    model, tables = run_concurrently(
        store.spark,
        lambda: load_current_model(store, model_name),
        lambda: read_rating_tables(store),
    )
    return score_ratings(*tables, model)


def rankings(
    store: Store,
    model: Model,
    user_filter: Lookup | None = None,
    limit: int = TOP_MOVIES_LIMIT,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Rank the top unseen candidates with ``model`` for all users, or those in ``user_filter``.

    ``carried`` holds passthrough columns, with at most one row per ``user_id``. They are joined
    before ranking to avoid shuffling the ranked rows, which are much wider than the profiles.
    """
    users, seen_lists, movies = map(store.read, ("users", "seen_lists", "movies"))
    profiles = build_user_profiles(
        users, seen_lists, candidate_ids(movies), model, user_filter
    )
    if carried is not None:
        profiles = profiles.join(carried, "user_id", "left")
    return rank_top_movies(profiles, movies, model, limit)


def load_archived_model(store: Store) -> Model:
    weights = unpack_blocks(store.read("flat_weights"), ARCHIVE_FACTORS)
    return Model.from_rows(weights, ARCHIVE_FACTORS, SQUARED)


def rejected_blocks(store: Store) -> Replace:
    """Build a change that records the archived weight blocks that fail validation."""
    validated_df = validate_blocks(store.read("flat_weights"), ARCHIVE_FACTORS)
    return Replace("rejected_blocks", get_rejected_rows(validated_df))


def get_responses(store: Store, requests: DataFrame) -> DataFrame:
    """Build a response for each of the distinct ``requests`` from the current recommendations."""
    return build_responses(requests, *read_recommendation_tables(store))
