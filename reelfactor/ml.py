"""A ``pyspark.ml`` factorization machine estimator for sparse or dense feature vectors.

Unlike Spark's built-in ``FMRegressor``, it can warm-start from an existing model, expands that
model when the number of features increases, and keeps the weights distributed.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.ml import Model as FittedTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfactor.functions.losses import LOGISTIC, SQUARED, sigmoid
from reelfactor.operators.examples import IS_VALID
from reelfactor.operators.model import Model, grow, initialize, validate_model_params
from reelfactor.operators.scoring import score_sparse
from reelfactor.operators.training import Losses, Shards, TrainingSettings, fit
from reelfactor.scratch import materialize
from reelfactor.sources.models import load_model, save_model

# Params that map to TrainingSettings fields of the same name.
_SHARED_SETTINGS = ("rounds", "epochs", "rate", "penalty", "shards", "seed")
_ROW_ID_COLUMN = "_reelfactor_row"


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _MachineParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    idCol = _param(
        "idCol", "a unique integer column, if any, that makes training repeatable"
    )
    validationCol = _param("validationCol", "a boolean column that marks held-out rows")
    k = _param("k", "factors per feature")
    loss = _param("loss", "'mse', or 'logloss' for labels that are positive or not")
    rounds = _param("rounds", "most rounds of shard training and averaging")
    epochs = _param("epochs", "passes over each shard in a round")
    rate = _param("rate", "AdaGrad's learning rate")
    penalty = _param(
        "penalty", "L2 penalty per example on the parameters that it touches"
    )
    minImprovement = _param(
        "minImprovement", "share by which a round must lower the loss"
    )
    shards = _param(
        "shards", "shards whose models are averaged; by default one per 25,000 rows"
    )
    seed = _param("seed", "seed of the starting weights, the shards and the order")

    def __init__(self, **params: Any):
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            idCol="id", validationCol=None, k=4, loss=SQUARED, minImprovement=None
        )
        self._setDefault(**{name: getattr(defaults, name) for name in _SHARED_SETTINGS})
        self._set(**params)


class FactorizationMachine(
    _MachineParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator configured by keyword params. The warm-start model ``start`` is not persisted."""

    def __init__(self, start: Model | None = None, **params: Any):
        super().__init__(**params)
        self.start = start

    def _fit(self, dataset: DataFrame) -> FactorizationMachineModel:
        get_param = self.getOrDefault
        validate_model_params(get_param("k"), get_param("loss"))
        settings = TrainingSettings(
            min_improvement=get_param("minImprovement"),
            **{name: get_param(name) for name in _SHARED_SETTINGS},
        )
        is_validation = (
            F.col(get_param("validationCol"))
            if get_param("validationCol")
            else F.lit(False)
        )
        has_ids = get_param("idCol") in dataset.columns
        examples_df = _as_examples(
            (
                dataset.withColumn(_ROW_ID_COLUMN, dataset[get_param("idCol")])
                if has_ids
                else _with_row_ids(dataset)
            ),
            self,
            F.col(self.getLabelCol()).cast("double").alias("label"),
            is_validation.eqNullSafe(True).alias("marked"),
        )
        num_features, num_invalid = examples_df.selectExpr(
            "max(width)", f"count_if(NOT {IS_VALID})"
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} rows have a label or feature that is not finite"
            )
        if get_param("loss") == LOGISTIC:
            examples_df = examples_df.withColumn(
                "label", F.expr("if(label > 0, 1D, -1D)")
            )
        initial_model = self._starting_model(dataset, num_features or 0)
        with Shards.at_random(examples_df, settings, "marked") as shards:
            return self._copyValues(
                FactorizationMachineModel(*fit(shards, initial_model, settings))
            )

    def _starting_model(self, dataset: DataFrame, num_features: int) -> Model:
        k, loss, seed = map(self.getOrDefault, ("k", "loss", "seed"))
        if self.start is None:
            return initialize(dataset.sparkSession, num_features, k, loss, seed)
        if (self.start.k, self.start.loss) != (k, loss):
            raise ValueError(
                f"cannot continue {self.start.description()} with k={k}, {loss=}"
            )
        return grow(
            self.start, dataset.sparkSession.range(num_features).toDF("pos"), seed
        )[0]


class FactorizationMachineModel(
    _MachineParams, FittedTransformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted model that predicts the raw score, or the probability for 'logloss'.

    Rows are scored independently and need no ID column. Rows that cannot be scored get null.
    ``machine`` is the underlying reelfactor model, and ``history`` holds the per-round losses.
    """

    def __init__(
        self, machine: Model | None = None, history: list[Losses] | None = None
    ):
        super().__init__()
        self.machine = machine
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = _with_row_ids(dataset)
        scored_df = score_sparse(
            _as_examples(indexed_df, self).drop("width"), self.machine
        )
        prediction_expr = sigmoid("score") if self.machine.loss == LOGISTIC else "score"
        predictions_df = scored_df.selectExpr("example_id", prediction_expr).toDF(
            _ROW_ID_COLUMN, self.getPredictionCol()
        )
        return indexed_df.join(predictions_df, _ROW_ID_COLUMN).drop(_ROW_ID_COLUMN)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.machine, f"{path}/machine")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> FactorizationMachineModel:
        model = super().load(path)
        model.machine = load_model(self.sparkSession, f"{path}/machine")
        return model


def _with_row_ids(dataset: DataFrame) -> DataFrame:
    """Add unique row IDs, materializing them eagerly so that task retries cannot reassign them."""
    return materialize(
        dataset.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    )


def _as_examples(
    dataset: DataFrame, params: _MachineParams, *extra_cols: Column
) -> DataFrame:
    """Unpack ML vectors in the JVM, returning (example_id, pos, val, width) and ``extra_cols``."""
    return dataset.select(
        F.col(_ROW_ID_COLUMN).cast("bigint").alias("example_id"),
        F.unwrap_udt(params.getFeaturesCol()).alias("vector"),
        *extra_cols,
    ).selectExpr(
        "* EXCEPT (vector)",
        "CAST(coalesce(vector.indices, transform(vector.values, (x, i) -> i)) AS array<long>) pos",
        "vector.values AS val",
        "coalesce(vector.size, array_size(vector.values)) AS width",
    )
