"""Tests for initializing, expanding, saving and publishing models."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from reelfactor.operators.model import Model, grow, initialize, normalize
from reelfactor.plans import models
from reelfactor.scratch import create_local_dataframe
from reelfactor.sources.models import load_current_model, load_model, save_model
from reelfactor.sources.store import Store
from tests.helpers import (
    collect_by_key,
    parameters,
    load_published_parameters,
    collect_rows,
    stopped_before_commit,
)


def make_small_model(spark, rows):
    weights_df = create_local_dataframe(
        spark, rows, "pos long, w double, v array<double>"
    )
    return Model.from_rows(weights_df, k=2, loss="mse")


def assert_unit_norm_blocks(model):
    """Assert that the linear and factor blocks are non-negative with unit L2 norm; return both."""
    linear = np.array([values[0] for values in model.values()])
    factors = np.array([value for values in model.values() for value in values[1:]])
    for block in (linear, factors):
        assert block.min() >= 0
        assert block @ block == pytest.approx(1)
    return linear, factors


def test_initial_model_is_uniform_over_full_feature_space(spark, site):
    model = parameters(collect_rows(models.fm_init(spark, site.folder)))

    max_pos = max(site.user_positions.union(*site.movies.values()))
    assert sorted(model) == list(range(-1, max_pos + 1))
    assert {len(values) for pos, values in model.items() if pos >= 0} == {5}
    for block in assert_unit_norm_blocks(model):
        quartiles = np.quantile(block / block.max(), [0.25, 0.5, 0.75])
        assert quartiles == pytest.approx([0.25, 0.5, 0.75], abs=0.08)
        assert len(set(block)) == len(block)


def test_initial_model_without_features_is_intercept_only(spark):
    assert parameters(collect_rows(initialize(spark, 0, 4, "mse").spread())) == {
        -1: [1.0]
    }


def test_grow_adds_only_missing_users_and_is_idempotent(spark, site, store_dir):
    rows = collect_by_key(models.fm_grow(spark, site.folder, store_dir), "pos").values()

    added = parameters(row for row in rows if row["is_new"])
    assert added.keys() == site.user_positions - site.model().keys()
    assert_unit_norm_blocks(added)
    assert parameters(row for row in rows if not row["is_new"]) == site.model()
    assert load_published_parameters(Store(spark, root=store_dir)) == parameters(rows)

    assert models.fm_grow(spark, site.folder, store_dir).filter("is_new").isEmpty()
    assert Store(spark, root=store_dir).version == 1


def test_single_new_user_is_initialized_with_weight_one(spark):
    model = make_small_model(spark, [(0, 0.5, [0.1, 0.2])])
    expanded, added = grow(
        model, create_local_dataframe(spark, [(0,), (7,), (7,)], "pos long")
    )
    assert (added.rows, expanded.positions, expanded.width) == (1, 2, 8)
    assert collect_by_key(expanded.weights, "pos")[7]["w"] == 1.0


def test_normalize_leaves_zero_block_unchanged(spark):
    model = normalize(make_small_model(spark, [(-1, 3.0, []), (0, 4.0, [0.0, 0.0])]))
    assert parameters(collect_rows(model.spread())) == {-1: [0.6], 0: [0.8, 0.0, 0.0]}


def test_load_rejects_incomplete_save_and_mismatched_k(spark, store_dir):
    model = make_small_model(spark, [(-1, 0.1 + 0.2, []), (3, 5e-324, [1 / 3, -1e300])])
    with stopped_before_commit("save"):
        save_model(model, store_dir)
    with pytest.raises(FileNotFoundError):
        load_model(spark, store_dir)

    save_model(model, store_dir)
    loaded = load_model(spark, store_dir)
    assert loaded.description() == model.description()
    assert collect_rows(loaded.weights) == collect_rows(model.weights)
    with pytest.raises(ValueError, match="has k=2, not k=5"):
        load_model(spark, store_dir, k=5)


def test_load_rejects_model_with_missing_part_file(spark, tmp_path):
    model = initialize(spark, 40, 2, "mse")
    save_model(
        replace(model, weights=model.weights.repartition(2)), str(tmp_path / "whole")
    )
    skip_part = shutil.ignore_patterns("part-00001*")
    with pytest.raises(ValueError, match="incomplete"):
        load_model(
            spark,
            str(
                shutil.copytree(tmp_path / "whole", tmp_path / "copy", ignore=skip_part)
            ),
        )


def test_import_writes_model_without_checkpointing(spark, site, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert not models.model_import(spark, site.folder).isEmpty()


def test_rollback_restores_archived_model_exactly(spark, site, store_dir):
    models.model_archive(spark, site.folder, store_dir, block_size=50)
    models.fm_grow(spark, site.folder, store_dir)
    models.model_import(spark, site.folder, store_dir, name="rating")

    store = Store(spark, root=store_dir)
    assert (
        load_published_parameters(store)
        == site.model()
        != load_published_parameters(store.at(2))
    )


def test_interrupted_publish_keeps_previous_version_current(spark, site, store_dir):
    initial_count = models.model_publish(spark, site.folder, store_dir).count()
    models.model_import(spark, site.folder, store_dir, name="rating")
    with stopped_before_commit("flatten"):
        models.model_publish(spark, site.folder, store_dir)
    assert Store(spark, root=store_dir).read("flat_rating").count() == initial_count

    rolled_back = load_current_model(Store(spark, root=store_dir))
    flattened = models.model_publish(spark, site.folder, store_dir)
    assert flattened.count() == 6 * rolled_back.positions + 1 != initial_count
    assert (
        Store(spark, root=store_dir).at(1).read("flat_rating").count() == initial_count
    )
