"""Jobs that break down model quality by segment and over time to detect degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.times import utc_month
from reelfactor.operators import diagnostics
from reelfactor.operators.metrics import compute_binned_roc_auc
from reelfactor.operators.scoring import score_ratings
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Store
from reelfactor.steps.views import (
    load_archived_model,
    read_rating_tables,
    get_scored_ratings,
)
from reelfactor.tasks import run_concurrently


def error_by_genre(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """Compute a rating model's bias and error for each genre."""
    store = Store(spark, data_dir, store_dir)
    return diagnostics.genre_errors(
        get_scored_ratings(store, name), store.read("movies")
    )


def compare_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the current and archived rating models by month, to inform a rollback decision."""
    store = Store(spark, data_dir, store_dir)
    current, archived = run_concurrently(
        spark, lambda: load_current_model(store), lambda: load_archived_model(store)
    )
    scored = score_ratings(*read_rating_tables(store), current, archived=archived)
    return diagnostics.monthly_comparison(scored)


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "like",
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate a classifier's ROC AUC for each month, within ``tolerance``."""
    scored = get_scored_ratings(Store(spark, data_dir, store_dir), name)
    monthly = scored.selectExpr(f"{utc_month('ts')} AS month", "label", "score")
    return compute_binned_roc_auc(monthly, "month", tolerance)


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """Estimate the median and tail quantiles of a rating model's absolute error per movie."""
    return diagnostics.error_quantiles(
        get_scored_ratings(Store(spark, data_dir, store_dir), name)
    )


def approx_feature_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct user count per movie feature, to find weights with low support."""
    store = Store(spark, data_dir, store_dir)
    return diagnostics.estimate_feature_reach(*read_rating_tables(store))
