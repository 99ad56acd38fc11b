"""Tests for the ``pyspark.ml`` estimator."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from reelfactor.ml import FactorizationMachine
from reelfactor.operators.model import initialize
from reelfactor.scratch import create_local_dataframe
from tests.brute_force import score
from tests.helpers import parameters, collect_rows


def test_reloaded_pipeline_predicts_pure_feature_interaction(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(1500, 2)).tolist()
    rows = [
        (key, a, b, float(a * b > 0), key % 5 == 0) for key, (a, b) in enumerate(points)
    ]
    df = create_local_dataframe(
        spark, rows, "id long, a double, b double, label double, held boolean"
    )
    stages = [
        VectorAssembler(inputCols=["a", "b"], outputCol="features"),
        FactorizationMachine(loss="logloss", rounds=2, rate=0.1, validationCol="held"),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(str(tmp_path / "pipeline"))

    predictions = PipelineModel.load(str(tmp_path / "pipeline")).transform(
        df.filter("held")
    )
    (accuracy,) = predictions.selectExpr(
        "avg(double((prediction > 0.5) = (label > 0)))"
    ).first()
    assert accuracy > 0.9
    initial, *_, final = fitted.stages[-1].history
    assert final.validation < initial.validation / 2


def test_warm_start_expands_model_to_feature_dimension(spark):
    vectors = [
        Vectors.sparse(5, {0: 1.0, 4: 2.0}),
        Vectors.sparse(5, {}),
        Vectors.dense(1, 0, 3),
    ]
    df = spark.createDataFrame(
        [(key, 3.0, vector) for key, vector in enumerate(vectors)],
        ["id", "label", "features"],
    )
    initial_model = initialize(spark, 3, 2, "mse")
    fitted = FactorizationMachine(initial_model, k=2, rounds=1).fit(df)

    model = parameters(collect_rows(fitted.machine.spread()))
    assert sorted(model) == [-1, 0, 1, 2, 3, 4]
    for row in fitted.transform(df).collect():
        features = dict(enumerate(row.features.toArray()))
        assert row.prediction == pytest.approx(score(model, features))
    with pytest.raises(ValueError, match="cannot continue"):
        FactorizationMachine(initial_model, k=3).fit(df)


def test_rows_with_duplicate_or_missing_ids_are_scored_independently(spark):
    rows = [(7, 1.0, Vectors.dense(x, 1)) for x in (1.0, 2.0, 2.0, -3.0)]
    df = spark.createDataFrame(rows, ["id", "label", "features"])
    fitted = FactorizationMachine(k=2, rounds=1, shards=2).fit(df.drop("id"))

    model = parameters(collect_rows(fitted.machine.spread()))
    expected = sorted(score(model, dict(enumerate(vector))) for _, _, vector in rows)
    for input_df in (df, df.drop("id")):
        scored = fitted.transform(input_df)
        assert scored.columns == [*input_df.columns, "prediction"]
        assert sorted(row.prediction for row in scored.collect()) == pytest.approx(
            expected
        )


def test_fit_rejects_non_finite_features(spark):
    df = spark.createDataFrame(
        [(1, 1.0, Vectors.dense(math.nan))], ["id", "label", "features"]
    )
    with pytest.raises(ValueError, match="1 rows"):
        FactorizationMachine().fit(df)
