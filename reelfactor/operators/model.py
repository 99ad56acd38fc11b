"""A second-order factorization machine stored as a table, with helpers to initialize or extend it.

For feature values x the score is ``intercept + sum(w_i x_i) + sum over i < j of
(v_i . v_j) x_i x_j`` (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions import named_columns
from reelfactor.functions.features import dot, factor_columns, vector
from reelfactor.functions.losses import validate_loss
from reelfactor.functions.numbers import double
from reelfactor.functions.randomness import uniform
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize_with_metrics

# Sentinel position that identifies the intercept row.
INTERCEPT_POS = -1

# SQL aggregates that derive a model's metadata from its rows (pos, w, v).
SUMMARY_AGGREGATES = {
    "intercept": f"coalesce(max(if(pos = {INTERCEPT_POS}, w, NULL)), 0D)",
    "positions": "count(if(pos >= 0, 1, NULL))",
    "width": "coalesce(max(pos) + 1, 0)",
}

_MEAN_UNIFORM_SQUARE = 1 / 3


@dataclass(frozen=True)
class Model:
    """A factorization machine with one row (pos, w, v) in ``weights`` per feature.

    Every user is a feature, so the weights stay distributed. ``positions`` is the number of
    features, and ``width`` is the highest position plus one.
    """

    weights: DataFrame
    intercept: float
    k: int
    loss: str
    positions: int
    width: int

    def __post_init__(self) -> None:
        validate_model_params(self.k, self.loss)

    @classmethod
    def from_rows(cls, df: DataFrame, k: int, loss: str) -> Model:
        """Build a model from valid rows (pos, w, v). A missing intercept defaults to 0."""
        df, metrics = materialize_with_metrics(df, **SUMMARY_AGGREGATES)
        return cls(df.filter("pos >= 0"), k=k, loss=loss, **metrics)

    @property
    def lookup(self) -> Lookup:
        """The weights as a lookup keyed on ``pos``."""
        return Lookup.counted(self.weights, "pos", self.positions, values=self.k + 2)

    def restricted_to(self, positions: Lookup) -> Model:
        """Return a model with only the rows for ``positions.pos``, such as those a batch needs."""
        weights, metrics = materialize_with_metrics(
            positions.join(self.weights, "left_semi"), positions="count(*)"
        )
        return replace(self, weights=weights, **metrics)

    def extended_by(self, other: Model) -> Model:
        """Return a copy with the weights of ``other`` appended. Positions must not overlap."""
        return replace(
            self,
            weights=self.weights.union(other.weights),
            positions=self.positions + other.positions,
            width=max(self.width, other.width),
        )

    def updated_from(self, other: Model) -> Model:
        """Return a copy updated with the intercept and weights of ``other``.

        Every position in ``other`` must already exist in this model.
        """
        unchanged = other.lookup.select("pos").join(self.weights, "left_anti")
        return replace(
            self, weights=unchanged.union(other.weights), intercept=other.intercept
        )

    def description(self) -> dict[str, Any]:
        """Return the model metadata: every field except ``weights``."""
        return {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "weights"
        }

    def rows(self) -> DataFrame:
        """Return the weights and intercept as rows (pos, w, v). The intercept's ``v`` is empty."""
        intercept = self.weights.sparkSession.sql(
            f"SELECT {INTERCEPT_POS}L, {double(self.intercept)}, CAST(array() AS array<double>)"
        )
        return self.weights.union(intercept)

    def spread(self) -> DataFrame:
        """Return :meth:`rows` in wide format, with one column per factor (v1 to vk)."""
        return self.rows().selectExpr("pos", "w", *factor_columns("v", self.k))


def validate_model_params(k: int, loss: str) -> None:
    validate_loss(loss)
    if k < 1:
        raise ValueError(f"a model needs at least one factor, not k={k}")


def normalize(model: Model) -> Model:
    """Scale all factors jointly to unit L2 norm, and likewise the linear weights and intercept."""
    squared_norms = model.weights.agg(
        *named_columns(**_sums_of_squares(model.k))
    ).first()
    linear_norm = _safe_norm(squared_norms["linear"] + model.intercept**2)
    weights = _divide_weights(
        model.weights, model.k, linear_norm, _safe_norm(squared_norms["factors"])
    )
    return replace(model, weights=weights, intercept=model.intercept / linear_norm)


def initialize(
    spark: SparkSession, width: int, k: int, loss: str, seed: int = 0
) -> Model:
    """Create a normalized model with uniform random weights for the positions below ``width``."""
    validate_model_params(k, loss)
    weights = _random_weights(spark.range(width).toDF("pos"), k, seed)
    return normalize(
        Model(weights, random.Random(seed).random(), k, loss, width, width)
    )


def initialize_for_positions(
    positions: DataFrame, k: int, loss: str, seed: int = 0
) -> Model:
    """Like :func:`initialize`, but create rows only for the values of ``positions.pos``.

    Unused positions below the width contribute their expected squared values to the norms, so a
    sparse feature space costs no more than a dense one.
    """
    raw_weights, metrics = _random_weights_with_stats(
        positions.select("pos").distinct(), k, seed
    )
    intercept = random.Random(seed).random()
    unused_squared_norm = (metrics["width"] - metrics["count"]) * _MEAN_UNIFORM_SQUARE
    linear_norm = _safe_norm(metrics["linear"] + unused_squared_norm + intercept**2)
    weights = _divide_weights(
        raw_weights,
        k,
        linear_norm,
        _safe_norm(metrics["factors"] + k * unused_squared_norm),
    )
    return Model(
        weights, intercept / linear_norm, k, loss, metrics["count"], metrics["width"]
    )


def initialize_missing_rows(model: Model, positions: DataFrame, seed: int = 0) -> Model:
    """Create separately normalized random weights for the positions missing from the model."""
    missing = model.lookup.join(positions.select("pos").distinct(), "left_anti")
    raw_weights, metrics = _random_weights_with_stats(missing, model.k, seed)
    weights = _divide_weights(
        raw_weights,
        model.k,
        _safe_norm(metrics["linear"]),
        _safe_norm(metrics["factors"]),
    )
    return replace(
        model, weights=weights, positions=metrics["count"], width=metrics["width"]
    )


def build_new_position_flags(added: Model) -> Lookup:
    """Build a lookup (pos, is_new) that flags the newly added positions."""
    return added.lookup.select("pos", "true AS is_new")


def grow(model: Model, positions: DataFrame, seed: int = 0) -> tuple[Model, Lookup]:
    """Extend the model using :func:`initialize_missing_rows`, leaving existing scores unchanged.

    Returns the extended model and a lookup that flags the new positions.
    """
    added = initialize_missing_rows(model, positions, seed)
    return model.extended_by(added), build_new_position_flags(added)


def _random_weights_with_stats(
    positions: DataFrame, k: int, seed: int
) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        _random_weights(positions, k, seed),
        count="count(*)",
        width="coalesce(max(pos) + 1, 0)",
        **_sums_of_squares(k),
    )


def _random_weights(positions: DataFrame, k: int, seed: int) -> DataFrame:
    factors = vector(k, lambda index: uniform(f"pos, {index + 1}", seed))
    return positions.selectExpr(
        "pos", f"{uniform('pos, 0', seed)} AS w", f"{factors} AS v"
    )


def _sums_of_squares(k: int) -> dict[str, str]:
    return {
        "linear": "coalesce(sum(w * w), 0D)",
        "factors": f"coalesce(sum({dot('v', 'v', k)}), 0D)",
    }


def _safe_norm(sum_of_squares: float) -> float:
    """Return the L2 norm, or 1 if it is zero to avoid division by zero."""
    return math.sqrt(sum_of_squares) or 1.0


def _divide_weights(
    weights: DataFrame, k: int, linear_norm: float, factor_norm: float
) -> DataFrame:
    scaled_factors = vector(k, lambda index: f"v[{index}] / {double(factor_norm)}")
    return weights.selectExpr(
        "pos", f"w / {double(linear_norm)} AS w", f"{scaled_factors} AS v"
    )
