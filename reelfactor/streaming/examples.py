"""Streaming jobs that process training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.functions.times import utc_day, utc_hour
from reelfactor.operators.diagnostics import aggregate_hourly_errors
from reelfactor.operators.examples import IS_VALID
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Change, Store, Upsert
from reelfactor.steps.retrain import model_changes, retrain, with_model_changes
from reelfactor.streaming.batches import run_batch
from reelfactor.tasks import run_concurrently

_HOURLY_SUMS = ("examples", "skipped", "squared_errors", "errors")
_HOURLY_SCHEMA = "start timestamp, examples bigint, skipped bigint, squared_errors double, errors double"


def drain_examples(store: Store, examples: DataFrame) -> DataFrame:
    """Consume the example queue exactly once, without deleting from it.

    Returns all consumed examples by batch. Invalid examples have null labels and features.
    """
    validated_df = examples.selectExpr("*", f"{IS_VALID} AS is_valid").selectExpr(
        "example_id",
        "is_valid",
        *(f"if(is_valid, {name}, NULL) AS {name}" for name in ("label", "pos", "val")),
    )
    consumed_df = run_batch(store, "drain", validated_df)
    return consumed_df.select(
        "example_id", "batch_id", "is_valid", "label", "pos", "val"
    )


def retrain_continuously(store: Store, examples: DataFrame) -> DataFrame:
    """Train the rating model on each batch of examples, and publish a version per batch.

    New users in a batch are added to the model. Returns the latest model, with a flag for added
    positions and the number of examples each position was trained on.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Change]:
        return retrain(store, batch_df, f"batch-{batch_id}", grow_for_all_users=False)

    run_batch(store, "retrain", examples, process_batch)
    changes = model_changes(store, range(store.version + 1))
    return with_model_changes(load_current_model(store).spread(), changes, "pos")


def monitor_hourly_loss(store: Store, examples: DataFrame) -> DataFrame:
    """Monitor the rating model's hourly error on incoming examples to detect drift early.

    ``hourly_errors`` stores running sums, so late data always counts toward its event-time hour.
    """

    def process_batch(batch_df: DataFrame, _: int) -> list[Change]:
        batch_totals, stored_totals = run_concurrently(
            store.spark,
            lambda: aggregate_hourly_errors(batch_df, load_current_model(store)),
            lambda: store.read("hourly_errors", _HOURLY_SCHEMA),
        )
        combined_df = batch_totals.selectExpr("*", "true AS changed").union(
            stored_totals.selectExpr("*", "false")
        )
        agg_exprs = named_columns(
            changed="any(changed)", **{name: f"sum({name})" for name in _HOURLY_SUMS}
        )
        updated_totals = (
            combined_df.groupBy("start")
            .agg(*agg_exprs)
            .filter("changed")
            .drop("changed")
        )
        return [Upsert("hourly_errors", updated_totals, key="start")]

    run_batch(store, "hourly_loss", examples, process_batch)
    return store.read("hourly_errors", _HOURLY_SCHEMA).selectExpr(
        f"{utc_day('start')} AS day",
        f"{utc_hour('start')} AS hour",
        "examples",
        "skipped",
        "try_divide(squared_errors, examples) AS mse",
        "try_divide(errors, examples) AS mean_error",
    )
