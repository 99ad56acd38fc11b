"""Batch scoring jobs that apply a stored model to every example in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.features import factor_columns
from reelfactor.functions.losses import loss_derivative, sigmoid, rating_target
from reelfactor.functions.numbers import is_finite
from reelfactor.operators.examples import IS_VALID, get_rejected_rows
from reelfactor.operators.scoring import compute_gradients, score_dense, score_sparse
from reelfactor.operators.training import TrainingSettings
from reelfactor.scratch import materialize
from reelfactor.sources.models import load_current_model, build_invalid_weights_report
from reelfactor.sources.schemas import DENSE_WIDTH
from reelfactor.sources.store import Replace, Store
from reelfactor.steps.views import get_scored_ratings
from reelfactor.tasks import run_concurrently


def fm_score_sparse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """Score all pending examples, recording a reason for any that cannot be scored.

    Writes ``example_scores`` and ``unscorable_examples``, and reports the model's invalid weights.
    """
    store = Store(spark, data_dir, store_dir)
    examples = store.read("pending_examples").select("example_id", "pos", "val")
    scores = materialize(score_sparse(examples, load_current_model(store, name)))
    store.commit(
        "score examples",
        Replace("example_scores", scores),
        Replace("unscorable_examples", get_rejected_rows(scores.drop("score"))),
        *build_invalid_weights_report(store, name),
    )
    return store.read("example_scores")


def fm_score_dense(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "dense",
) -> DataFrame:
    """Score all dense examples. Vectors with the wrong length or invalid values get a null score."""
    store = Store(spark, data_dir, store_dir)
    examples = store.read("dense_examples").drop("label")
    return score_dense(examples, load_current_model(store, name), DENSE_WIDTH)


def fm_probability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "like",
) -> DataFrame:
    """Predict the probability that the user likes the movie, for every logged rating."""
    return get_scored_ratings(Store(spark, data_dir, store_dir), name).selectExpr(
        "rating_id",
        "score",
        f"{sigmoid('score')} AS probability",
        "score >= 0 AS predicted",
    )


def fm_loss_derivative(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each pending example's loss derivative for the rating model and the like classifier."""
    store = Store(spark, data_dir, store_dir)
    examples = store.read("pending_examples").filter(is_finite("label"))

    def compute_derivatives(name: str) -> DataFrame:
        model = load_current_model(store, name)
        target_expr = f"{rating_target(model.loss, 'label')} AS target"
        scored = score_sparse(
            examples.selectExpr("example_id", target_expr, "pos", "val"), model
        )
        return scored.filter("status = 'ok'").selectExpr(
            "example_id",
            f"'{model.loss}' AS loss",
            "target",
            "score",
            f"{loss_derivative(model.loss, label='target')} AS derivative",
        )

    rating, like = run_concurrently(
        spark,
        lambda: compute_derivatives("rating"),
        lambda: compute_derivatives("like"),
    )
    return rating.union(like)


def fm_gradients(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalty: float = TrainingSettings.penalty,
) -> DataFrame:
    """Compute each pending example's regularized gradient for every parameter that it uses."""
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store)
    return compute_gradients(
        store.read("pending_examples").filter(IS_VALID), model, penalty
    ).selectExpr(
        "example_id",
        "pos",
        "grad_w",
        *factor_columns("grad_v", model.k, prefix="grad_v"),
    )
