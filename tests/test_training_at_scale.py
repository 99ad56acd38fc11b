"""Test that training keeps memory and shuffle size small and is unaffected by partitioning."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelfactor.operators import adagrad, bundles, packs, training
from reelfactor.operators.arrow_lists import from_matrix
from reelfactor.operators.model import Model, initialize
from reelfactor.operators.training import Shards, TrainingSettings
from reelfactor.scratch import create_local_dataframe
from tests.brute_force import Example, mean_loss, filter_scorable, split, train_round
from tests.helpers import assert_same_model, parameters, collect_rows

UNSHUFFLED_SETTINGS = TrainingSettings(epochs=1, shuffle=False)
WEIGHTS = {-1: [0.5]} | {pos: [0.1, pos % 7 / 10, -0.2] for pos in (*range(40), 10**15)}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(pos, w, v) for pos, (w, *v) in WEIGHTS.items()]
    weights_df = create_local_dataframe(
        spark, rows, "pos long, w double, v array<double>"
    )
    return Model.from_rows(weights_df, k=2, loss="mse")


def test_pack_round_trips_using_under_five_bytes_per_feature():
    rng, count = np.random.default_rng(0), 5_000
    pos = rng.integers(100, size=(count, 9)) + 10**12 * np.arange(9)
    val = rng.choice([1.0, 0.5, 0.33], size=pos.shape)
    columns = {
        "example_id": np.arange(count),
        "pos": from_matrix(pos),
        "val": from_matrix(val),
    }
    constants = {"label": 3.0, "held_out": False, "shard": 0, "pack": 0, "block": 0}
    packed_row = packs.packed(
        pa.table(columns | {name: [x] * count for name, x in constants.items()})
    )

    (pack,) = packs.deserialize_packs(packed_row)
    np.testing.assert_array_equal(
        pack.slot_pos[pack.slot].reshape(count, -1)[:, 1:], pos
    )
    np.testing.assert_array_equal(pack.values[pack.code].reshape(count, -1)[:, 1:], val)
    assert packed_row.nbytes < 5 * pos.size


def test_bundle_partition_ids_match_spark_expression(spark):
    pos = np.array([-1, 2**63 - 1, *range(0, 12_000, 12)])
    positions_df = create_local_dataframe(spark, zip(pos.tolist()), "pos long")
    expected = dict(
        positions_df.selectExpr("pos", bundles.partition_id_expr("pos", 12)).collect()
    )

    bundled = bundles.bundle_by_partition(
        bundles.Rows(pos, np.ones((2, len(pos)))), 0, 12
    )
    actual = {
        position: partition_id
        for index, partition_id in enumerate(bundled["part"].to_pylist())
        for position in bundles.weight_rows(bundled.slice(index, 1), 1).pos.tolist()
    }
    assert actual == expected
    assert len(bundled) == 12


def test_bundled_training_rounds_match_reference_adagrad(spark, model, monkeypatch):
    for name, limit in (
        ("BLIND_COPIES", 0),
        ("PART_POSITIONS", 2),
        ("PACK_ENTRIES", 40),
    ):
        monkeypatch.setattr(training, name, limit)
    monkeypatch.setattr(training, "BLOCK_ENTRIES", 150)
    feature_maps = ({i % 5: 1.0, 20 + i % 25: 0.5, 10**15: 2.0} for i in range(100))
    examples = [
        Example(97 * i, i % 4.0, features)
        for i, features in enumerate([{}, *feature_maps])
    ]
    rows = [
        (e.id, e.label, list(e.features), list(e.features.values())) for e in examples
    ]
    schema = "example_id long, label double, pos array<long>, val array<double>"
    train, validation = split(filter_scorable(examples, WEIGHTS))

    expected = WEIGHTS
    with Shards.by_id_range(
        create_local_dataframe(spark, rows, schema), "example_id % 5 = 0"
    ) as shards:
        for _ in range(2):
            model, _, count, losses_before = shards.train_round(
                model, UNSHUFFLED_SETTINGS
            )
            assert losses_before == pytest.approx(
                [mean_loss(expected, subset) for subset in (train, validation)]
            )
            assert count == len(train)
            expected = train_round(expected, train)
            assert_same_model(parameters(collect_rows(model.spread())), expected)


def make_single_feature_examples(spark, count):
    return spark.range(count).selectExpr(
        "id AS example_id", "3D AS label", "array(id % 40) AS pos", "array(1D) AS val"
    )


def count_shards_per_task(shards, model):
    intercepts_df = shards.train_apart(model, UNSHUFFLED_SETTINGS).filter("pos = -1")
    task_counts_df = (
        intercepts_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return [row["count"] for row in task_counts_df.collect()]


def test_range_sharding_limits_shards_per_task(spark, model, monkeypatch):
    monkeypatch.setattr(training, "cores", lambda _: 1)
    counts = count_shards_per_task(
        Shards.by_id_range(make_single_feature_examples(spark, 160_000)), model
    )
    assert sum(counts) == 160
    assert max(counts) <= 60


def test_bundle_is_lossless_and_smaller_than_raw_weight_deltas():
    deltas = np.random.default_rng(0).normal(size=(6, 5_000))
    deltas[0, :4] = np.nan, np.inf, -0.0, 5e-324
    rows = bundles.Rows(
        3 * np.arange(5_000) - 1, np.vstack([deltas, np.ones((5, 5_000))])
    )
    bundled = bundles.bundle_by_partition(rows, holder=0, parts=1)

    assert bundled.nbytes < deltas.nbytes
    for actual, expected in zip(bundles.weight_rows(bundled, k=5), rows, strict=True):
        assert actual.tobytes() == expected.tobytes()


def test_random_sharding_limits_shards_per_task(spark, model):
    examples_df = make_single_feature_examples(spark, 160_000)
    settings = TrainingSettings(shard_size=1_000)
    counts = count_shards_per_task(
        Shards.at_random(examples_df, settings, tasks=1), model
    )
    assert sum(counts) == 160
    assert max(counts) <= 40


def test_fit_models_matches_fitting_each_model_separately(spark, monkeypatch):
    monkeypatch.setattr(training, "BLIND_COPIES", 0)
    initial_models = [initialize(spark, 40, k, "mse", seed=k) for k in (3, 1)]
    penalties = [0.01, 0.5]
    examples_df = spark.range(600).selectExpr(
        "id AS example_id",
        "id % 4 AS label",
        "array(id % 7, 7 + id % 33) pos",
        "array(1D, 2D) val",
    )
    settings = TrainingSettings(epochs=2, shards=3, min_improvement=0.99, patience=2)
    with Shards.at_random(
        examples_df, settings, "example_id % 5 = 0", tasks=2
    ) as shards:
        results = training.fit_models(shards, initial_models, penalties, settings)
        for actual, initial_model, penalty in zip(
            results, initial_models, penalties, strict=True
        ):
            expected = training.fit(
                shards, initial_model, replace(settings, rounds=2, penalty=penalty)
            )
            np.testing.assert_allclose(actual.history, expected.history, rtol=1e-12)
            assert_same_model(
                *(
                    parameters(collect_rows(result.model.spread()))
                    for result in (actual, expected)
                )
            )
        with pytest.raises(ValueError, match="same positions"):
            shards.losses_together([initial_models[0], initialize(spark, 39, 1, "mse")])


def test_block_encodes_each_entry_as_one_integer_and_deduplicates_values():
    rng, count = np.random.default_rng(0), 300
    pos = rng.integers(10, size=(3, count, 4)) + 10 * np.arange(4)
    val = rng.choice([1.0, 0.5, -0.33], size=pos.shape)

    def make_pack(index):
        columns = {
            "example_id": range(count),
            "pos": from_matrix(pos[index]),
            "val": from_matrix(val[index]),
        }
        constants = {
            "label": 3.0,
            "held_out": False,
            "shard": index,
            "pack": index,
            "block": 0,
        }
        return packs.packed(
            pa.table(columns | {name: [x] * count for name, x in constants.items()})
        )

    block = adagrad._Block(
        packs.deserialize_packs(pa.concat_tables(map(make_pack, range(3)))),
        bundles.Rows(np.arange(40), np.ones((3, 40))),
        adagrad.TrainingPassSpec([0.0], [2], [0.01], "mse", 1, 0.01, None),
    )
    assert block.values.tolist() == [-0.33, 0.5, 1.0]
    assert block.entries.itemsize == 2
    row, code = np.divmod(
        block.entries.reshape(3, count, 5)[..., 1:], 2**block.code_bits
    )
    np.testing.assert_array_equal(block.positions[block.slot_row[row // 2]], pos)
    np.testing.assert_array_equal(block.values[code], val)
