"""Test a hand-checkable model: four features, two factors, learning rate and L2 penalty 0.01."""

import pytest

from reelfactor.operators.metrics import compute_mean_loss
from reelfactor.operators.model import Model
from reelfactor.operators.scoring import compute_gradients, score_sparse
from reelfactor.operators.training import Shards, TrainingSettings
from reelfactor.scratch import create_local_dataframe
from tests.helpers import collect_by_key

WEIGHTS = [
    (-1, 0.5, []),
    (0, 0.1, [0.1, 0.2]),
    (1, -0.2, [0.3, -0.1]),
    (2, 0.3, [-0.2, 0.4]),
    (3, 0.0, [0.5, 0.5]),
]
EXAMPLES = [
    (4.0, [0, 2], [1.0, 1.0]),
    (3.0, [0, 1, 3], [1.0, 2.0, 1.0]),
    (1.0, [1], [1.0]),
    (2.0, [], []),
]


@pytest.fixture(scope="module")
def model(spark):
    weights_df = create_local_dataframe(
        spark, WEIGHTS, "pos long, w double, v array<double>"
    )
    return Model.from_rows(weights_df, k=2, loss="mse")


def make_examples(spark, ids):
    rows = [(example_id, *example) for example_id, example in zip(ids, EXAMPLES)]
    schema = "example_id long, label double, pos array<long>, val array<double>"
    return create_local_dataframe(spark, rows, schema)


def test_scores_and_mean_squared_error(spark, model):
    scored_df = score_sparse(make_examples(spark, [1, 2, 3, 4]), model)
    scores = dict(scored_df.select("example_id", "score").collect())
    assert scores == pytest.approx({1: 0.96, 2: 0.57, 3: 0.30, 4: 0.50})
    assert compute_mean_loss(scored_df, "mse").first().loss == pytest.approx(4.471625)


def test_gradients(spark, model):
    gradients = collect_by_key(
        compute_gradients(make_examples(spark, [1]), model, penalty=0.01), "pos"
    )
    linear_gradients = {pos: row["grad_w"] for pos, row in gradients.items()}
    assert linear_gradients == pytest.approx({-1: -6.075, 0: -6.079, 2: -6.077})
    assert gradients[0]["grad_v"] + gradients[2]["grad_v"] == pytest.approx(
        [1.217, -2.43, -0.61, -1.212]
    )


@pytest.mark.parametrize(
    "ids, linear, first_factors",
    [
        pytest.param(
            [1, 2, 3],
            [0.517728827, 0.116037959, -0.188677133, 0.309867297, 0.009792492],
            [0.101861448, 0.214072531],
            id="three examples in one shard",
        ),
        pytest.param(
            [1, 1001],
            [0.509830803, 0.109831053, -0.195026242, 0.304933649, 0.004897402],
            [0.101051594, 0.208745315],
            id="two shards, so that feature 2 moves half as far",
        ),
    ],
)
def test_weights_after_one_epoch(spark, model, ids, linear, first_factors):
    shards = Shards.by_id_range(make_examples(spark, ids))
    result = shards.train_round(model, TrainingSettings(epochs=1, shuffle=False))
    rows = collect_by_key(result.model.rows(), "pos")
    assert [rows[pos]["w"] for pos in range(-1, 4)] == pytest.approx(linear, abs=1e-9)
    assert rows[0]["v"] == pytest.approx(first_factors, abs=1e-9)
