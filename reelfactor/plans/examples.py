"""Jobs that prepare training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.losses import signed_label
from reelfactor.operators.examples import (
    validate_dense_examples,
    validate_documents,
    get_rejected_rows,
    sort_features,
)
from reelfactor.operators.users import compute_feature_space
from reelfactor.scratch import materialize
from reelfactor.sources.documents import read_json_documents
from reelfactor.sources.schemas import DENSE_WIDTH
from reelfactor.sources.store import Replace, Store
from reelfactor.steps.fitting import rejected_ratings
from reelfactor.steps.views import get_validated_ratings
from reelfactor.tasks import run_concurrently


def rating_examples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the sparse training set from the full rating log, with a status for every rating.

    Writes ``rating_examples``, and ``rejected_ratings`` for ratings that produce no example.
    """
    store = Store(spark, data_dir, store_dir)
    validated_df = get_validated_ratings(store)
    examples = validated_df.filter("status = 'ok'").select(
        "rating_id", "label", "pos", "val"
    )
    store.commit(
        "examples", Replace("rating_examples", examples), rejected_ratings(validated_df)
    )
    return _union_rejected_rows(
        "rating_id", store.read("rating_examples"), store.read("rejected_ratings")
    )


def load_example_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    documents_dir: str,
) -> DataFrame:
    """Validate examples exported as JSON lines against the current feature space.

    Writes valid rows to ``loaded_examples`` with sorted positions, and the rest to
    ``rejected_documents``, including the raw text of malformed lines.
    """
    store = Store(spark, data_dir, store_dir)
    documents, feature_space = run_concurrently(
        spark,
        lambda: materialize(
            read_json_documents(spark, documents_dir, "pending_examples")
        ),
        lambda: compute_feature_space(store.read("users"), store.read("movies")),
    )
    validated_df = validate_documents(documents, feature_space.width)
    valid_df = validated_df.filter("status = 'ok'").select(
        "example_id", "ts", "label", "pos", "val"
    )
    store.commit(
        "load documents",
        Replace("loaded_examples", sort_features(valid_df)),
        Replace("rejected_documents", get_rejected_rows(validated_df)),
    )
    loaded_df = store.read("loaded_examples").drop("ts")
    return _union_rejected_rows(
        "example_id", loaded_df, store.read("rejected_documents")
    )


def signed_labels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert the dense examples' labels to -1 and 1, as required for logistic training.

    Rows without a finite label are written to ``unlabelled_dense_examples``.
    """
    store = Store(spark, data_dir, store_dir)
    validated_df = validate_dense_examples(store.read("dense_examples"), DENSE_WIDTH)
    unlabelled_df = get_rejected_rows(validated_df.filter("status = 'bad_label'"))
    store.commit("signed labels", Replace("unlabelled_dense_examples", unlabelled_df))
    return validated_df.filter("status != 'bad_label'").selectExpr(
        "example_id",
        f"{signed_label('label')} AS label",
        "status = 'ok' AS is_valid",
        "if(status = 'ok', features, NULL) AS features",
    )


def _union_rejected_rows(
    key_col: str, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    valid_df = valid_df.selectExpr(key_col, "'ok' AS status", f"* EXCEPT ({key_col})")
    return valid_df.unionByName(
        rejected_df.selectExpr(key_col, "reason AS status"), allowMissingColumns=True
    )
