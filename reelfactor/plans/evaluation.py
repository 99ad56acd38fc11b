"""Jobs that compute overall evaluation metrics for the stored models.

The classifier jobs return two rows: 'like' is evaluated on the logged ratings and 'dense' on the
dense examples.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.losses import LOGISTIC, SQUARED
from reelfactor.functions.numbers import finite_or_null
from reelfactor.operators import metrics
from reelfactor.operators.examples import to_signed_dense_examples
from reelfactor.operators.scoring import score_dense, score_pairs, score_sparse
from reelfactor.sources.models import load_current_model
from reelfactor.sources.schemas import DENSE_WIDTH
from reelfactor.sources.store import Store
from reelfactor.steps.views import read_rating_tables, get_scored_ratings
from reelfactor.tasks import run_concurrently


def fm_evaluate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """Compute a model's mean squared error on the rating log and on the pending examples."""
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store, name)

    def summarize_mse(dataset_name: str, scored_df: DataFrame) -> DataFrame:
        return metrics.compute_mean_loss(scored_df, SQUARED).selectExpr(
            f"'{dataset_name}' AS data_set", "examples", "skipped", "loss AS mse"
        )

    def evaluate_ratings() -> DataFrame:
        ratings, users, movies = read_rating_tables(store)
        labelled_df = ratings.selectExpr("*", f"{finite_or_null('rating')} AS label")
        return summarize_mse(
            "ratings", score_pairs(labelled_df, users, movies, "left", score=model)
        )

    def evaluate_pending() -> DataFrame:
        label_expr = f"{finite_or_null('label')} AS label"
        pending_df = store.read("pending_examples").selectExpr(
            "example_id", label_expr, "pos", "val"
        )
        return summarize_mse("pending", score_sparse(pending_df, model))

    ratings_mse_df, pending_mse_df = run_concurrently(
        spark, evaluate_ratings, evaluate_pending
    )
    return ratings_mse_df.union(pending_mse_df)


def log_loss(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute both classifiers' mean log loss, with probabilities clipped away from 0 and 1."""
    losses_df = _evaluate_classifiers(
        Store(spark, data_dir, store_dir),
        lambda scored_df: metrics.compute_mean_loss(scored_df, LOGISTIC),
    )
    return losses_df.selectExpr("model_name", "examples", "loss AS log_loss")


def accuracy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute both classifiers' confusion matrix and accuracy at a probability threshold of 0.5."""
    return _evaluate_classifiers(Store(spark, data_dir, store_dir), metrics.confusion)


def roc_auc(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute both classifiers' exact area under the ROC curve."""
    return _evaluate_classifiers(Store(spark, data_dir, store_dir), metrics.roc_area)


def average_precision(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute both classifiers' step-wise area under the precision-recall curve."""
    return _evaluate_classifiers(
        Store(spark, data_dir, store_dir), metrics.precision_recall_area
    )


def threshold_curve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "like",
    levels_per_unit: int = 1000,
) -> DataFrame:
    """Tabulate a classifier's ROC and precision-recall curves for threshold selection."""
    scored_df = get_scored_ratings(Store(spark, data_dir, store_dir), name)
    return metrics.build_threshold_table(scored_df, levels_per_unit)


def _evaluate_classifiers(
    store: Store, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def score_dense_examples() -> DataFrame:
        examples = to_signed_dense_examples(store.read("dense_examples"), DENSE_WIDTH)
        scored_df = score_dense(
            examples, load_current_model(store, "dense"), DENSE_WIDTH
        )
        return scored_df.filter("score IS NOT NULL")

    like_metrics_df, dense_metrics_df = run_concurrently(
        store.spark,
        lambda: metric_fn(get_scored_ratings(store, "like")).selectExpr(
            "'like' AS model_name", "*"
        ),
        lambda: metric_fn(score_dense_examples()).selectExpr(
            "'dense' AS model_name", "*"
        ),
    )
    return like_metrics_df.union(dense_metrics_df)
