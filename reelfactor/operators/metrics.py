"""Evaluation metrics for scored examples (label, score). Classification labels are -1 and 1.

The ranking metrics first count examples per distinct score, which collapses ties into one row, and
then compute cumulative counts over range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.functions.losses import example_loss
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.ordering import add_running_totals
from reelfactor.scratch import materialize_with_metrics

# Scores that agree to 6 decimals count as tied.
_ROUNDED_SCORE = "rint(score * 1e6)"

# Bins widen away from 0, so a few diverged scores cannot inflate the bin count.
_SCORE_BIN = "floor(asinh(score) * 256)"

_CLASS_COUNTS = {
    "positives": "count_if(label > 0)",
    "negatives": "count_if(label <= 0)",
}
_CONCORDANT_PAIRS = "sum(positives * (negatives_so_far - negatives / 2))"


def compute_mean_loss(scored: DataFrame, loss: str) -> DataFrame:
    """Return one row (examples, skipped, loss), skipping rows with a null score or label."""
    loss_expr = example_loss(loss)
    return scored.selectExpr(
        f"count({loss_expr}) AS examples",
        f"count(*) - count({loss_expr}) AS skipped",
        f"avg({loss_expr}) AS loss",
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix and accuracy as one row. A score >= 0 predicts a positive."""
    return scored.selectExpr(
        "count_if(score >= 0 AND label > 0) AS true_pos",
        "count_if(score >= 0 AND label <= 0) AS false_pos",
        "count_if(score < 0 AND label <= 0) AS true_neg",
        "count_if(score < 0 AND label > 0) AS false_neg",
        "avg(double((score >= 0) = (label > 0))) AS accuracy",
    )


def roc_area(
    scored: DataFrame, by: Sequence[str] = (), level: str = _ROUNDED_SCORE
) -> DataFrame:
    """Compute ROC AUC per group as (positives, negatives, auc). Tied pairs count as half."""
    class_counts = _count_classes_by_level(scored, level, by)
    class_counts, _ = add_running_totals(
        class_counts, [*by, "level"], negatives_so_far="negatives"
    )
    prior_group_negatives = "min(negatives_so_far - negatives)"
    return class_counts.groupBy(*by).agg(
        *named_columns(
            positives="coalesce(sum(positives), 0)",
            negatives="coalesce(sum(negatives), 0)",
            auc=f"try_divide(try_divide({_CONCORDANT_PAIRS}, sum(positives)) - {prior_group_negatives},"
            " sum(negatives))",
        )
    )


def compute_binned_roc_auc(scored: DataFrame, by: str, tolerance: float) -> DataFrame:
    """Approximate :func:`roc_area` per group to within ``tolerance`` using a small histogram.

    Only pairs in the same bin can be miscounted, so the histogram also gives an error bound.
    Groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    histogram = _count_classes_by_level(scored, _SCORE_BIN, [by]).selectExpr(
        "*",
        f"sum(negatives) OVER (PARTITION BY {by} ORDER BY level) AS negatives_so_far",
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    estimates = histogram.groupBy(by).agg(
        *named_columns(
            positives="sum(positives)",
            negatives="sum(negatives)",
            auc=f"try_divide({_CONCORDANT_PAIRS}, {pair_count})",
            error=f"coalesce(try_divide(sum(positives * (negatives / 2)), {pair_count}), 0D)",
        )
    )
    estimates, metrics = materialize_with_metrics(
        estimates, worst="coalesce(max(error), 0D)"
    )
    within_tolerance = estimates.filter(f"error <= {tolerance}").drop("error")
    if metrics["worst"] <= tolerance:
        return within_tolerance
    fallback_groups = Lookup.of(estimates.filter(f"error > {tolerance}").select(by), by)
    return within_tolerance.union(
        roc_area(fallback_groups.join(scored, "left_semi"), [by], level="score")
    )


def precision_recall_area(scored: DataFrame) -> DataFrame:
    """Compute average precision as one row (examples, positives, average_precision)."""
    return _compute_threshold_metrics(scored, _ROUNDED_SCORE).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS examples",
        "coalesce(sum(positives), 0) AS positives",
        "try_divide(sum(positives * precision), sum(positives)) AS average_precision",
    )


def build_threshold_table(scored: DataFrame, levels_per_unit: int) -> DataFrame:
    """Return ROC and precision-recall points at each level ``floor(levels_per_unit * score)``."""
    return _compute_threshold_metrics(scored, f"floor({levels_per_unit} * score)").drop(
        *_CLASS_COUNTS
    )


def _compute_threshold_metrics(scored: DataFrame, level: str) -> DataFrame:
    """Compute classification metrics using each level as an inclusive decision threshold."""
    class_counts = _count_classes_by_level(scored, level)
    descending_order = ["-double(level)"]
    class_counts, totals = add_running_totals(
        class_counts, descending_order, true_pos="positives", false_pos="negatives"
    )
    return class_counts.selectExpr(
        "*",
        "true_pos / (true_pos + false_pos) AS precision",
        f"try_divide(true_pos, {totals['true_pos']}L) AS recall",
        f"try_divide(false_pos, {totals['false_pos']}L) AS false_pos_rate",
    )


def _count_classes_by_level(
    scored: DataFrame, level: str, by: Sequence[str] = ()
) -> DataFrame:
    return scored.groupBy(*by, *named_columns(level=level)).agg(
        *named_columns(**_CLASS_COUNTS)
    )
