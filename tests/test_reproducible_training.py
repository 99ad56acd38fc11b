"""Tests comparing the distributed trainer with a scalar reference implementation of AdaGrad."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from reelfactor.operators import training
from reelfactor.operators.examples import IS_VALID
from reelfactor.plans import reproducible
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Store
from tests.brute_force import (
    mean_loss,
    filter_scorable,
    split,
    train_round,
    train_shards,
)
from tests.helpers import (
    assert_same_model,
    collect_by_key,
    parameters,
    load_published_parameters,
    collect_rows,
    stopped_before_commit,
)
from tests.made_up_site import START_TIME, records


def collect_models_by(df, column):
    groups = defaultdict(list)
    for row in collect_rows(df):
        groups[row[column]].append(row)
    return {key: parameters(rows) for key, rows in groups.items()}


def assert_same_models(actual, expected):
    assert actual.keys() == expected.keys()
    for key in expected:
        assert_same_model(actual[key], expected[key])


@pytest.fixture
def queued(site):
    return filter_scorable(site.pending, site.model())


def test_sparse_shard_training_matches_reference(spark, site, queued):
    actual = collect_models_by(
        reproducible.fm_shard_train_sparse(spark, site.folder), "shard"
    )
    assert_same_models(actual, train_shards(site.model(), queued, epochs=5))


def test_dense_shard_training_matches_reference(spark, site):
    actual = collect_models_by(
        reproducible.fm_shard_train_dense(spark, site.folder), "shard"
    )
    assert_same_models(
        actual, train_shards(site.model("dense"), site.dense, 5, "logloss")
    )


@pytest.mark.parametrize(
    "scale", ["small", "many tasks", "many tasks and a large model"]
)
def test_model_average_is_independent_of_scale(
    spark, site, queued, monkeypatch, request, scale
):
    if "many tasks" in scale:
        monkeypatch.setattr(training, "BLOCK_ENTRIES", len(queued))
        monkeypatch.setattr(training, "BLIND_COPIES", 0)
    if "large model" in scale:
        request.getfixturevalue("large_tables")
    rows = collect_by_key(reproducible.model_average(spark, site.folder), "pos")

    assert_same_model(
        parameters(rows.values()), train_round(site.model(), queued, epochs=5)
    )
    pos_shards = {
        (pos, example.id // 1000)
        for example in queued
        for pos in (-1, *example.features)
    }
    shard_counts = Counter(pos for pos, _ in pos_shards)
    assert all(row["shards"] == shard_counts[pos] for pos, row in rows.items())


@pytest.mark.parametrize(
    ("label", "values"), [(3.0, [1e30, 1e-30]), (1e120, [1.0, 2.0])]
)
def test_training_uses_extreme_inputs_unmodified(spark, site, site_with, label, values):
    # Deliberately extreme examples: one for training and one for validation in jobs with a holdout.
    rows = [(key, START_TIME, label, [1, 2], values) for key in (1, 5)]
    extreme = site_with(pending_examples=records("pending_examples", rows))
    initial = site.model()
    trained = train_round(site.model(), extreme.pending)

    actual = collect_models_by(
        reproducible.fm_shard_train_sparse(spark, extreme.folder), "shard"
    )
    assert_same_models(actual, train_shards(initial, extreme.pending, epochs=5))
    curve = collect_by_key(
        reproducible.fm_learning_curve(spark, extreme.folder, rounds=1), "round"
    )
    assert [curve[round_num]["val_loss"] for round_num in (0, 1)] == pytest.approx(
        [
            mean_loss(model, extreme.pending)
            for model in (initial, train_round(initial, extreme.pending[:1]))
        ]
    )
    (day_metrics,) = collect_rows(
        reproducible.daily_retrain_backfill(spark, extreme.folder)
    )
    assert [day_metrics["mse_before"], day_metrics["mse_after"]] == pytest.approx(
        [mean_loss(model, extreme.pending) for model in (initial, trained)]
    )


def test_training_uses_extreme_dense_values_unmodified(spark, site, site_with):
    rows = [(key, float(key), [1e30, 1e-30, *[0.0] * 14]) for key in (0, 1)]
    extreme = site_with(dense_examples=records("dense_examples", rows))
    actual = collect_models_by(
        reproducible.fm_shard_train_dense(spark, extreme.folder), "shard"
    )
    assert_same_models(
        actual, train_shards(site.model("dense"), extreme.dense, 5, "logloss")
    )


def test_averaging_only_over_shards_containing_each_feature(spark, site, queued):
    store = Store(spark, site.folder)
    shards = training.Shards.by_id_range(
        store.read("pending_examples").filter(IS_VALID)
    )
    settings = training.TrainingSettings(epochs=1, shuffle=False, holders_only=True)
    actual = shards.train_round(load_current_model(store), settings).model

    shard_models = train_shards(site.model(), queued, epochs=1).values()
    expected = {
        pos: np.mean(
            [shard[pos] for shard in shard_models if pos in shard] or [stored], axis=0
        )
        for pos, stored in site.model().items()
    }
    assert_same_model(parameters(collect_rows(actual.spread())), expected)


def test_model_average_without_examples_returns_stored_model(spark, site, site_with):
    rows = collect_rows(
        reproducible.model_average(spark, site_with(pending_examples=[]).folder)
    )
    assert parameters(rows) == site.model()
    assert {row["shards"] for row in rows} == {0}


def test_checkpoints_recover_from_partial_write(spark, site, queued, store_dir):
    with stopped_before_commit("round 2"):
        reproducible.model_checkpoints(spark, site.folder, store_dir)
    actual = collect_models_by(
        reproducible.model_checkpoints(spark, site.folder, store_dir), "round"
    )

    expected, model = {}, site.model()
    for round_num in (1, 2, 3):
        expected[round_num] = model = train_round(model, queued)
    assert_same_models(actual, expected)


def test_learning_curve_matches_reference(spark, site, queued):
    curve = collect_by_key(reproducible.fm_learning_curve(spark, site.folder), "round")

    assert curve.keys() == {0, 1, 3, 5}
    model, (train, validation) = site.model(), split(queued)
    for round_num in range(6):
        if round_num in curve:
            assert curve[round_num]["train_loss"] == pytest.approx(
                mean_loss(model, train)
            )
            assert curve[round_num]["val_loss"] == pytest.approx(
                mean_loss(model, validation)
            )
        model = train_round(model, train)


def test_early_stopping_matches_reference_and_keeps_best_round(spark, site, store_dir):
    history = collect_by_key(
        reproducible.fm_fit_until_converged(spark, site.folder, store_dir), "round"
    )

    train, validation = split(site.dense)
    models = [site.model("dense")]
    losses = [mean_loss(models[0], validation, "logloss")]
    while len(losses) == 1 or len(losses) <= 50 and losses[-1] <= 0.99 * losses[-2]:
        models.append(train_round(models[-1], train, loss="logloss"))
        losses.append(mean_loss(models[-1], validation, "logloss"))
    assert [
        history[round_num]["val_loss"] for round_num in sorted(history)
    ] == pytest.approx(losses)
    best_round = losses.index(min(losses))
    assert [round_num for round_num, row in history.items() if row["is_best"]] == [
        best_round
    ]
    assert_same_model(
        load_published_parameters(Store(spark, root=store_dir), "converged"),
        models[best_round],
    )


@pytest.mark.parametrize(
    "empty, validating", [("train_loss", True), ("val_loss", False)]
)
def test_fit_stops_at_round_zero_if_either_split_is_empty(
    spark, site, site_with, empty, validating
):
    rows = [
        r
        for r in site.table("dense_examples")
        if (r["example_id"] % 5 == 0) == validating
    ]
    data_dir = site_with(dense_examples=rows).folder
    (result,) = collect_rows(reproducible.fm_fit_until_converged(spark, data_dir))
    assert (result["round"], result["is_best"], result[empty]) == (0, True, None)


def test_backfill_resumes_at_first_uncommitted_day(spark, site, queued, store_dir):
    timestamps = {
        row["example_id"]: row["ts"] for row in site.table("pending_examples")
    }
    examples_by_day = defaultdict(list)
    for example in queued:
        examples_by_day[(timestamps[example.id] + timedelta(hours=12)).date()].append(
            example
        )

    with stopped_before_commit(f"backfill {sorted(examples_by_day)[1]}"):
        reproducible.daily_retrain_backfill(spark, site.folder, store_dir)
    actual = collect_by_key(
        reproducible.daily_retrain_backfill(spark, site.folder, store_dir), "run_day"
    )

    assert actual.keys() == examples_by_day.keys()
    store = Store(spark, site.folder, store_dir)
    model = site.model()
    for version, (day, examples) in enumerate(sorted(examples_by_day.items()), start=1):
        assert actual[day]["examples"] == len(examples)
        assert actual[day]["mse_before"] == pytest.approx(mean_loss(model, examples))
        model = train_round(model, examples)
        assert actual[day]["mse_after"] == pytest.approx(mean_loss(model, examples))
        assert_same_model(load_published_parameters(store.at(version)), model)
    assert not store.backlog("pending_examples").has_files
