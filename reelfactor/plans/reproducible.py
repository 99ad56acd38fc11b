"""Deterministic training jobs that are reproducible from the data alone.

They start from a stored model, shard by ranges of 1000 ids and process examples in ascending id
order, so no random seed is needed. Use them to audit the trainer or to compare it against another
implementation.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.features import factor_columns
from reelfactor.functions.numbers import double
from reelfactor.functions.times import next_run_day
from reelfactor.operators.examples import (
    IS_VALID,
    dense_to_sparse,
    to_signed_dense_examples,
)
from reelfactor.operators.model import Model
from reelfactor.operators.training import (
    RoundResult,
    Shards,
    TrainingSettings,
    fit,
    should_stop_early,
    iter_training_rounds,
)
from reelfactor.policy import RETRAIN_HOUR
from reelfactor.scratch import split_by
from reelfactor.sources.models import load_current_model, build_publish_changes
from reelfactor.sources.schemas import DENSE_WIDTH
from reelfactor.sources.snapshots import RoundSnapshots
from reelfactor.sources.store import Append, Backlog, MetadataEntry, Replace, Store
from reelfactor.steps.fitting import held_out, history_table, lowest_validation_loss
from reelfactor.steps.retrain import compute_batch_losses, quarantine_examples
from reelfactor.tasks import run_concurrently

_FIVE_EPOCHS = TrainingSettings(shuffle=False)
_ONE_EPOCH = TrainingSettings(epochs=1, shuffle=False)

_BACKFILL_PROGRESS = "backfill_progress"
_BACKFILL_SCHEMA = "run_day date, examples bigint, mse_before double, mse_after double"


def fm_shard_train_sparse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each shard's rating model weights after five epochs on the pending examples."""
    store = Store(spark, data_dir, store_dir)
    return _train_shard_models(
        *_prepared(store, "rating", _read_pending_examples(store))
    )


def fm_shard_train_dense(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each shard's dense model weights after five epochs on the dense examples."""
    store = Store(spark, data_dir, store_dir)
    return _train_shard_models(*_prepared(store, "dense", _read_dense_examples(store)))


def model_average(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run one full round on the pending examples: train each shard, then average the models."""
    store = Store(spark, data_dir, store_dir)
    model, shards = _prepared(store, "rating", _read_pending_examples(store))
    result = shards.train_round(model, _FIVE_EPOCHS)
    weight_expr = f"coalesce(w, {double(result.model.intercept)}) AS w"
    return result.tallied.selectExpr(
        "pos", "shards", weight_expr, *factor_columns("v", model.k)
    )


def model_checkpoints(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = 3,
    stop_after: int = 2,
) -> DataFrame:
    """Train on the pending examples, saving a snapshot per round, and return all snapshots.

    Training stops after round ``stop_after`` and resumes from storage, simulating a crash to verify
    that the snapshots are sufficient for recovery.
    """
    store = Store(spark, data_dir, store_dir)
    initial_model, shards = _prepared(store, "rating", _read_pending_examples(store))
    with shards:
        for target_rounds in (min(stop_after, rounds), rounds):
            snapshots = RoundSnapshots(store, "checkpoints", initial_model, _ONE_EPOCH)
            fit(
                shards,
                initial_model,
                replace(_ONE_EPOCH, rounds=target_rounds),
                snapshots,
            )
    snapshot_dfs = (
        snapshots.load(round_number)
        .spread()
        .selectExpr(f"{round_number} AS round", "*")
        for round_number in range(1, rounds + 1)
    )
    return reduce(DataFrame.union, snapshot_dfs)


def fm_learning_curve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = 5,
    every: int = 2,
) -> DataFrame:
    """Track training and validation loss on the pending examples, and write ``learning_curve``.

    Losses are reported before training, after round 1 and then at intervals of ``every`` rounds.
    """
    store = Store(spark, data_dir, store_dir)
    initial_model, shards = _prepared(
        store, "rating", _read_pending_examples(store), held_out()
    )
    with shards:
        history = fit(shards, initial_model, replace(_ONE_EPOCH, rounds=rounds)).history
    curve = history_table(spark, history).filter(
        f"round = 0 OR (round - 1) % {every} = 0"
    )
    store.commit("learning curve", Replace("learning_curve", curve))
    return store.read("learning_curve")


def fm_fit_until_converged(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "converged",
    min_improvement: float = 0.01,
) -> DataFrame:
    """Continue training the dense classifier, with early stopping on validation loss.

    Writes ``<name>_loss_history`` and publishes the best round's model under ``name``.
    """
    store = Store(spark, data_dir, store_dir)
    initial_model, shards = _prepared(
        store, "dense", _read_dense_examples(store), held_out()
    )
    early_stop_settings = replace(_ONE_EPOCH, min_improvement=min_improvement)
    with shards:
        for model, history in iter_training_rounds(shards, initial_model, _ONE_EPOCH):
            best_round = lowest_validation_loss(history)
            if best_round == len(history) - 1:
                best_model = model
            if None in history[-1] or should_stop_early(history, early_stop_settings):
                break
    history_df = history_table(spark, history).selectExpr(
        "*", f"round = {best_round} AS is_best"
    )
    store.commit(
        f"fit {name}",
        Replace(f"{name}_loss_history", history_df),
        *build_publish_changes(best_model, name, best_round=best_round),
    )
    return store.read(f"{name}_loss_history")


def daily_retrain_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill missed daily retraining runs in order, and return each day's MSE before and after.

    Each example is assigned to the first daily run after its timestamp. Each day is published as a
    separate model version, and a restart resumes from the first unpublished day. Examples are marked
    as consumed once the last day completes. The model's feature space is not extended, so valid
    examples with an unknown feature position stay queued for the next retraining.
    """
    store = Store(spark, data_dir, store_dir)
    progress = store.note(_BACKFILL_PROGRESS) or {"through": "", "queue_end": None}
    backlog = store.backlog("pending_examples", progress["queue_end"])
    if backlog.has_files:
        model = _run_backfill(store, backlog, after=progress["through"])
        quarantined = quarantine_examples(store, "backfill", backlog.rows, model)
        deferred = quarantined.rows.filter("reason = 'unknown_feature'")
        backlog = backlog.keeping(
            backlog.rows.join(deferred, "example_id", "left_semi")
        )
        store.commit(
            "backfill", backlog, quarantined, MetadataEntry(_BACKFILL_PROGRESS, None)
        )
    return store.read("backfill_losses", _BACKFILL_SCHEMA)


def _run_backfill(store: Store, backlog: Backlog, after: str) -> Model:
    """Train and publish a model for each day in the backlog later than the ISO date ``after``."""
    run_day_expr = f"{next_run_day('ts', RETRAIN_HOUR)} AS run_day"
    with_run_day = backlog.rows.filter(IS_VALID).selectExpr(
        "* EXCEPT (ts)", run_day_expr
    )
    model, by_day = run_concurrently(
        store.spark,
        lambda: load_current_model(store),
        lambda: split_by(with_run_day, "run_day"),
    )
    batches = {
        day: examples for day, examples in by_day.items() if day.isoformat() > after
    }

    def train(day: date, initial_model: Model) -> RoundResult:
        return Shards.by_id_range(batches[day]).train_round(initial_model, _ONE_EPOCH)

    def publish(day: date, result: RoundResult) -> None:
        losses = compute_batch_losses(batches[day], result).selectExpr(
            f"date'{day}' AS run_day", "*"
        )
        store.commit(
            f"backfill {day}",
            *build_publish_changes(result.model, run_id=day.isoformat()),
            Append("backfill_losses", losses),
            MetadataEntry(
                _BACKFILL_PROGRESS,
                {"through": day.isoformat(), "queue_end": backlog.end},
            ),
        )

    # Evaluate and publish each day's model concurrently with the next day's training.
    publish_tasks = []
    for day in batches:
        result, *_ = run_concurrently(
            store.spark, partial(train, day, model), *publish_tasks
        )
        model = result.model
        publish_tasks = [partial(publish, day, result)] if result.examples else []
    run_concurrently(store.spark, *publish_tasks)
    return model


def _read_pending_examples(store: Store) -> DataFrame:
    return store.read("pending_examples").filter(IS_VALID)


def _read_dense_examples(store: Store) -> DataFrame:
    return dense_to_sparse(
        to_signed_dense_examples(store.read("dense_examples"), DENSE_WIDTH)
    )


def _prepared(
    store: Store, name: str, examples: DataFrame, validation_predicate: str = "false"
) -> tuple[Model, Shards]:
    model, shards = run_concurrently(
        store.spark,
        lambda: load_current_model(store, name),
        lambda: Shards.by_id_range(examples, validation_predicate),
    )
    return model, shards


def _train_shard_models(model: Model, shards: Shards) -> DataFrame:
    shard_weights = shards.train_apart(model, _FIVE_EPOCHS)
    return shard_weights.selectExpr("shard", "pos", "w", *factor_columns("v", model.k))
