"""Test fitting user weights from each user's ratings: fold-in, adoption, rollback and refit."""

import numpy as np
import pytest
from reelfactor.operators.training import TrainingSettings
from reelfactor.plans import adoption, models
from reelfactor.scratch import materialize
from reelfactor.sources.store import Store
from tests.brute_force import mean_loss, get_new_user_examples, ridge_fit, split
from tests.helpers import (
    assert_sampled_from,
    assert_same_model,
    collect_by_key,
    parameters,
    load_published_parameters,
    collect_rows,
    collect_shuffle_stats,
    stopped_before_commit,
)
from tests.made_up_site import records


def select_user_per_position(site, model):
    """Map each position missing from the model to a (user ID, examples) pair.

    If users share a position, select the one with the most examples.
    """
    ranked = sorted(
        get_new_user_examples(site, model).items(), key=lambda x: (len(x[1]), -x[0])
    )
    return {site.users[user_id][0]: (user_id, examples) for user_id, examples in ranked}


def with_fitted_users(site, model):
    selected_users = select_user_per_position(site, model).items()
    return model | {
        pos: ridge_fit(model, pos, examples) for pos, (_, examples) in selected_users
    }


def test_fold_in_matches_reference_ridge_regression(spark, site):
    actual = collect_by_key(adoption.fold_in_new_users(spark, site.folder), "user_id")

    model = site.model()
    examples_by_user = get_new_user_examples(site, model)
    assert examples_by_user and actual.keys() == examples_by_user.keys()
    for user_id, examples in examples_by_user.items():
        pos = site.users[user_id][0]
        weights = ridge_fit(model, pos, examples)
        expected = [
            user_id,
            pos,
            len(examples),
            *weights,
            mean_loss(model | {pos: weights}, examples),
        ]
        assert list(actual[user_id].values()) == pytest.approx(expected, abs=1e-8)


def test_adoption_adds_users_with_most_examples_and_is_idempotent(
    spark, site, store_dir
):
    with stopped_before_commit("adopt"):
        adoption.adopt_folded_in_users(spark, site.folder, store_dir)
    actual = collect_by_key(
        adoption.adopt_folded_in_users(spark, site.folder, store_dir), "pos"
    )

    assert_same_model(
        parameters(actual.values()), with_fitted_users(site, site.model())
    )
    assert (
        parameters(row for row in actual.values() if not row["is_new"]) == site.model()
    )
    new_rows = (row for row in actual.values() if row["is_new"])
    assert {row["pos"]: (row["user_id"], row["examples"]) for row in new_rows} == {
        pos: (user_id, len(examples))
        for pos, (user_id, examples) in select_user_per_position(
            site, site.model()
        ).items()
    }
    assert (
        adoption.adopt_folded_in_users(spark, site.folder, store_dir)
        .filter("is_new")
        .isEmpty()
    )
    assert Store(spark, root=store_dir).version == 1


def test_rollback_restores_archived_model_and_regenerates_recommendations(
    spark, site, store_dir
):
    with stopped_before_commit("rollback"):
        adoption.model_rollback(spark, site.folder, store_dir)
    actual = collect_by_key(
        adoption.model_rollback(spark, site.folder, store_dir), "user_id"
    )

    store = Store(spark, site.folder, store_dir)
    archived_model = parameters(collect_rows(models.model_import(spark, site.folder)))
    assert_same_model(
        load_published_parameters(store), with_fitted_users(site, archived_model)
    )
    assert load_published_parameters(store.at(0)) == site.model()
    pools = site.pools(load_published_parameters(store))
    stored = collect_by_key(store.read("recommendations"), "user_id")
    assert actual.keys() == stored.keys() == site.users.keys()
    for user_id, row in actual.items():
        pool, (pos, _) = pools.get(user_id, []), site.users[user_id]
        origin = (
            "archive"
            if pos in archived_model
            else "fitted" if user_id in pools else "none"
        )
        assert (row["origin"], row["pool_size"]) == (origin, len(pool))
        assert row["best_movie_id"] == next(iter(pool), None)
        assert row["still_eligible"] == len(
            site.lists.get(user_id, set()).intersection(pool)
        )
        assert row["rec"] == stored[user_id]["rec"]
        assert_sampled_from(row["rec"], pool, 40)
    assert (
        collect_by_key(
            adoption.model_rollback(spark, site.folder, store_dir), "user_id"
        )
        == actual
    )
    assert Store(spark, root=store_dir).version == 1


def test_rollback_does_not_shuffle_candidate_pools_or_new_recommendations(
    spark, site, monkeypatch
):
    shuffled_columns = set()

    def materialize_spy(df):
        shuffled_columns.update(*(columns for columns, _ in collect_shuffle_stats(df)))
        return materialize(df)

    monkeypatch.setattr(adoption, "materialize", materialize_spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        adoption.model_rollback(spark, site.folder)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "user_id" in shuffled_columns and not shuffled_columns & {
        "ids",
        "pool",
        "rec",
    }


def test_rollback_with_invalid_archive_preserves_model_and_recommendations(
    spark, site, site_with, store_dir
):
    data_dir = site_with(
        flat_weights=records("flat_weights", [(0, [1.0], [1.0])])
    ).folder
    assert adoption.model_rollback(spark, data_dir, store_dir).isEmpty()
    assert models.model_import(spark, data_dir, store_dir, name="rating").isEmpty()
    store = Store(spark, data_dir, store_dir)
    assert load_published_parameters(store) == site.model() and not store.has_written(
        "recommendations"
    )
    assert store.read("rejected_blocks").count() == 1
