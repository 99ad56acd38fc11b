"""Steps that incrementally train the rating model on new examples."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.functions.numbers import double, is_finite
from reelfactor.functions.randomness import derive_seed
from reelfactor.operators.examples import (
    IS_VALID,
    find_new_user_positions,
    find_untrainable_examples,
)
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.metrics import compute_mean_loss
from reelfactor.operators.model import (
    Model,
    build_new_position_flags,
    initialize_missing_rows,
)
from reelfactor.operators.scoring import score_sparse
from reelfactor.operators.training import RoundResult, Shards, TrainingSettings
from reelfactor.sources.models import (
    load_current_model,
    build_invalid_weights_report,
    build_revision_changes,
)
from reelfactor.sources.store import Append, Change, MetadataEntry, Store
from reelfactor.steps import build_log_append
from reelfactor.tasks import run_concurrently

# Daily volume is low, so use small shards to keep training parallel.
_ONE_PASS = TrainingSettings(epochs=1, shard_size=4_000)

_LAST_RETRAINING = "last_retraining"
_CHANGES_SCHEMA = (
    "pos bigint, is_new boolean, examples bigint, run_id string, version int"
)


def retrain(
    store: Store,
    examples: DataFrame,
    run_id: str,
    grow_for_all_users: bool = True,
    holders_only: bool = False,
) -> list[Change]:
    """Train the current rating model for one single-epoch round and return the changes to commit.

    Weights are first initialized for all missing users, or only for those in ``examples`` if
    ``grow_for_all_users`` is false. Only new rows and rows referenced by the examples are trained
    and written. If there are no trainable examples, no model is published. See
    :class:`TrainingSettings` for ``holders_only``.
    """
    seed = derive_seed("retrain", run_id)
    settings = replace(_ONE_PASS, seed=seed, holders_only=holders_only)
    valid_df = examples.filter(IS_VALID)
    model, active_positions, shards = run_concurrently(
        store.spark,
        lambda: load_current_model(store),
        lambda: Lookup.of(examples.selectExpr("explode(pos) AS pos").distinct(), "pos"),
        lambda: Shards.at_random(valid_df, settings),
    )

    def initialize_new_users() -> Model:
        users = store.read("users")
        required_positions = (
            users
            if grow_for_all_users
            else find_new_user_positions(valid_df, model.lookup, users)
        )
        return initialize_missing_rows(model, required_positions, seed)

    existing_weights, new_weights = run_concurrently(
        store.spark, lambda: model.restricted_to(active_positions), initialize_new_users
    )
    submodel = existing_weights.extended_by(new_weights)
    result, quarantine_changes = run_concurrently(
        store.spark,
        lambda: shards.train_round(submodel, settings),
        lambda: [
            quarantine_examples(store, run_id, examples, submodel),
            *build_invalid_weights_report(store),
        ],
    )
    if not result.examples:
        return quarantine_changes
    changed_df = (
        build_new_position_flags(new_weights)
        .join(result.tallied, "left")
        .filter("is_new OR examples > 0")
    )
    changed_df = changed_df.selectExpr(
        "pos", "is_new IS NOT NULL AS is_new", "examples"
    )
    full_model = model.extended_by(new_weights).updated_from(result.model)
    return [
        *build_revision_changes(
            store, full_model, result.model, run_id=run_id, shards=shards.count
        ),
        MetadataEntry(_LAST_RETRAINING, store.version + 1),
        build_log_append(store, run_id, "model_changes", changed_df),
        build_log_append(
            store, run_id, "retraining_losses", compute_batch_losses(examples, result)
        ),
        *quarantine_changes,
    ]


def retrain_from_queue(store: Store, run_id: str, holders_only: bool = False) -> None:
    """Retrain on the pending examples, then publish the model and consume them in one commit."""
    backlog = store.backlog("pending_examples")
    if backlog.has_files or backlog.kept_at:
        changes = retrain(store, backlog.rows, run_id, holders_only=holders_only)
        store.commit(f"retrain {run_id}", *changes, backlog)


def quarantine_examples(
    store: Store, run_id: str, examples: DataFrame, model: Model
) -> Append:
    """Build an append that logs the ID and rejection reason of each untrainable example."""
    rejected_df = find_untrainable_examples(examples, model.lookup)
    return build_log_append(store, run_id, "rejected_examples", rejected_df)


def compute_batch_losses(examples: DataFrame, result: RoundResult) -> DataFrame:
    """Return one row (examples, mse_before, mse_after) for a round's trainable ``examples``."""
    labelled_df = examples.filter(is_finite("label")).select(
        "example_id", "label", "pos", "val"
    )
    scored_df = score_sparse(labelled_df, result.model)
    return compute_mean_loss(scored_df, result.model.loss).selectExpr(
        "examples", f"{double(result.before.train)} AS mse_before", "loss AS mse_after"
    )


def model_changes(store: Store, versions: range) -> DataFrame:
    """Return, per position, whether retraining added it and its example count in ``versions``."""
    change_log = store.read("model_changes", _CHANGES_SCHEMA)
    change_log = change_log.filter(
        f"version >= {versions.start} AND version < {versions.stop}"
    )
    return change_log.groupBy("pos").agg(
        *named_columns(is_new="any(is_new)", examples="sum(examples)")
    )


def get_latest_retraining_versions(store: Store) -> range:
    """Return the version of the most recent retraining as a range for :func:`model_changes`."""
    version = store.note(_LAST_RETRAINING, 0)
    return range(version, version + 1)


def with_model_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Left join ``changes`` on ``pos``, placing ``is_new`` and ``examples`` right after ``key``."""
    return df.join(changes, "pos", "left").selectExpr(
        key,
        "coalesce(is_new, false) AS is_new",
        "coalesce(examples, 0) AS examples",
        *(name for name in df.columns if name not in (key, "pos")),
    )
