"""Build training examples from ratings and validate prebuilt examples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.features import (
    has_null,
    has_duplicates,
    well_formed,
    is_valid_dense,
)
from reelfactor.functions.losses import rating_target, signed_label
from reelfactor.functions.numbers import all_finite, is_finite
from reelfactor.operators.catalog import parse_features
from reelfactor.operators.lookup import Lookup, join_all
from reelfactor.operators.users import get_user_features
from reelfactor.tasks import run_concurrently

# Whether a sparse example (label, pos, val) is valid for training. Never null.
IS_VALID = f"({is_finite('label')} AND {well_formed()})"


def examples_from_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add ``status`` to each rating and, where it is 'ok', the example (label, pos, val).

    Each example contains the movie's features followed by the user's.
    """
    user_features = get_user_features(users).toDF("user_id", "user_pos", "user_val")
    movie_features = parse_features(movies).select("movie_id", "usable", "pos", "val")
    user_lookup, movie_lookup = run_concurrently(
        ratings.sparkSession,
        lambda: Lookup.of(user_features, "user_id"),
        lambda: Lookup.of(movie_features, "movie_id"),
    )
    status = first_failure(
        "ok",
        bad_rating=f"NOT {is_finite('rating')}",
        unknown_user="user_pos IS NULL",
        unknown_movie="usable IS NULL",
        bad_movie="NOT usable",
    )
    joined = join_all(ratings, [user_lookup, movie_lookup], "left")
    return joined.selectExpr("*", f"{status} AS status").selectExpr(
        *ratings.columns,
        "status",
        "if(status = 'ok', rating, NULL) AS label",
        "if(status = 'ok', concat(pos, array(user_pos)), NULL) AS pos",
        "if(status = 'ok', concat(val, array(user_val)), NULL) AS val",
    )


def build_training_set(validated: DataFrame, loss: str) -> DataFrame:
    """Return the valid rows from :func:`examples_from_ratings`, labeled for ``loss``."""
    return validated.filter("status = 'ok'").selectExpr(
        "rating_id AS example_id",
        f"{rating_target(loss, 'label')} AS label",
        "pos",
        "val",
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rows that failed validation, with ``status`` renamed to ``reason``."""
    return validated.filter("status != 'ok'").withColumnRenamed("status", "reason")


def validate_documents(documents: DataFrame, num_features: int) -> DataFrame:
    """Validate documents as sparse examples, adding ``status``: 'ok' or the first failed check."""
    status = first_failure(
        "ok",
        unreadable="unreadable IS NOT NULL OR example_id IS NULL",
        bad_label=f"NOT {is_finite('label')}",
        missing_list="pos IS NULL OR val IS NULL",
        length_mismatch="array_size(pos) != array_size(val)",
        bad_element=f"{has_null('pos')} OR NOT {all_finite('val')}",
        repeated_position=has_duplicates("pos"),
        out_of_range=f"array_min(pos) < 0 OR array_max(pos) >= {num_features}",
    )
    return documents.selectExpr("*", f"{status} AS status")


def sort_features(examples: DataFrame) -> DataFrame:
    """Sort each example's (pos, val) pairs by ascending position."""
    zipped = examples.selectExpr(
        "* EXCEPT (pos, val)", "sort_array(arrays_zip(pos, val)) AS pairs"
    )
    return zipped.selectExpr("* EXCEPT (pairs)", "pairs.pos AS pos", "pairs.val AS val")


def find_untrainable_examples(
    examples: DataFrame, known_positions: Lookup
) -> DataFrame:
    """Return (example_id, reason) for examples that are invalid or have an unknown position."""
    invalid_examples = examples.filter(f"NOT {IS_VALID}").selectExpr(
        "example_id", f"if({is_finite('label')}, 'bad_features', 'bad_label') AS reason"
    )
    example_positions = examples.selectExpr("example_id", "explode(pos) AS pos")
    unmatched = known_positions.join(example_positions, "left_anti").selectExpr(
        "example_id", "'unknown_feature'"
    )
    # If both apply, the 'bad_*' reason takes precedence because it sorts first.
    return (
        invalid_examples.union(unmatched)
        .groupBy("example_id")
        .agg(*named_columns(reason="min(reason)"))
    )


def find_new_user_positions(
    valid_examples: DataFrame, known_positions: Lookup, users: DataFrame
) -> DataFrame:
    """Return new user positions from examples whose unknown positions all belong to users."""
    user_lookup = Lookup.of(
        users.selectExpr("pos", "true AS registered").distinct(), "pos"
    )
    example_positions = valid_examples.selectExpr("example_id", "explode(pos) AS pos")
    unknown_positions = user_lookup.join(
        known_positions.join(example_positions, "left_anti"), "left"
    )
    all_registered_expr = (
        "every(registered IS NOT NULL) OVER (PARTITION BY example_id) AS curable"
    )
    return unknown_positions.selectExpr("pos", all_registered_expr).filter("curable")


def validate_dense_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Add ``status`` to dense examples: 'bad_label', 'bad_features' or 'ok'."""
    status = first_failure(
        "ok",
        bad_label=f"NOT {is_finite('label')}",
        bad_features=f"NOT {is_valid_dense('features', num_features)}",
    )
    return examples.selectExpr("*", f"{status} AS status")


def to_signed_dense_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Return the valid dense examples with their 0/1 labels mapped to -1/+1."""
    valid_examples = examples.filter(
        f"{is_finite('label')} AND {is_valid_dense('features', num_features)}"
    )
    return valid_examples.selectExpr(
        "example_id", f"double({signed_label('label')}) AS label", "features"
    )


def dense_to_sparse(examples: DataFrame) -> DataFrame:
    """Replace ``features`` with (pos, val), keeping zeros so that every position is regularized."""
    return examples.selectExpr(
        "* EXCEPT (features)",
        "sequence(0L, array_size(features) - 1L) AS pos",
        "features AS val",
    )
