"""Jobs that fold in users missing from a model using their own ratings, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.features import factor_columns
from reelfactor.functions.randomness import derive_seed
from reelfactor.operators.flat_layout import validate_blocks
from reelfactor.operators.fold_in import best_supported, fold_in
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.model import Model, build_new_position_flags
from reelfactor.operators.ranking import sample_recommendations
from reelfactor.operators.training import TrainingSettings
from reelfactor.scratch import materialize
from reelfactor.sources.models import (
    load_current_model,
    build_invalid_weights_report,
    get_model_metadata,
    build_publish_changes,
    build_revision_changes,
)
from reelfactor.sources.schemas import ARCHIVE_FACTORS
from reelfactor.sources.store import Replace, Store
from reelfactor.steps.views import (
    load_archived_model,
    rankings,
    read_rating_tables,
    rejected_blocks,
)
from reelfactor.tasks import run_concurrently

_ROLLBACK_SCHEMA = (
    "user_id bigint, origin string, pool_size int, best_movie_id bigint, still_eligible int,"
    " rec array<bigint>"
)


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalty: float = TrainingSettings.penalty,
) -> DataFrame:
    """Fit users missing from the rating model and write their rows to ``folded_in_users``."""
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store)
    fitted_users_df = fold_in(*read_rating_tables(store), model, penalty)
    store.commit("fold in", Replace("folded_in_users", fitted_users_df))
    return store.read("folded_in_users").selectExpr(
        "* EXCEPT (v, mse)", *factor_columns("v", model.k), "mse"
    )


def adopt_folded_in_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalty: float = TrainingSettings.penalty,
) -> DataFrame:
    """Fold in missing users who have ratings and publish the rating model so they can be served.

    Returns the published model. Each position added by this run is flagged ``is_new`` and includes
    the ``user_id`` and ``examples`` count it was fitted on. When users share a position, the one
    with the most examples is used. Existing scores are unchanged.
    """
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store)
    selected_users, added = _fit_missing_users(store, model, penalty)
    if added.positions:
        changes = build_revision_changes(store, model.extended_by(added), added)
        store.commit("adopt users", *changes, *build_invalid_weights_report(store))
    published_df = load_current_model(store).spread()
    return (
        selected_users.select("pos", "user_id", "examples")
        .join(published_df, "left")
        .selectExpr(
            "pos",
            "user_id IS NOT NULL AS is_new",
            "user_id",
            "examples",
            *published_df.columns[1:],
        )
    )


def model_rollback(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str = "manual",
    penalty: float = TrainingSettings.penalty,
) -> DataFrame:
    """Restore the archived model, fold in newer users and resample all recommendations.

    The model and recommendations are published in one commit, and previous versions stay readable.
    Rerunning with the same ``run_id`` is a no-op while that model is current.

    Writes and returns ``rollback_report``, which holds each user's ``origin`` ("archive", "fitted"
    or "none"), their new recommendations, and how many previously recommended movies are
    ``still_eligible``. If the archive has no valid blocks, only ``rejected_blocks`` is written.
    """
    store = Store(spark, data_dir, store_dir)
    if (get_model_metadata(store, "rating") or {}).get("rollback") == run_id:
        return store.read("rollback_report")
    valid_blocks_df = validate_blocks(
        store.read("flat_weights"), ARCHIVE_FACTORS
    ).filter("status = 'ok'")
    archived_model, no_valid_blocks = run_concurrently(
        spark, lambda: load_archived_model(store), valid_blocks_df.isEmpty
    )
    if no_valid_blocks:
        store.commit(f"rollback {run_id}", rejected_blocks(store))
        return store.read("rollback_report", _ROLLBACK_SCHEMA).filter("false")

    _, added = _fit_missing_users(store, archived_model, penalty)
    restored_model = archived_model.extended_by(added)
    report_df = _build_rollback_report(
        store, restored_model, added, derive_seed("rollback", run_id, store.version)
    )
    store.commit(
        f"rollback {run_id}",
        *build_publish_changes(restored_model, rollback=run_id),
        Replace("recommendations", report_df.select("user_id", "rec")),
        Replace("rollback_report", report_df),
        rejected_blocks(store),
    )
    return store.read("rollback_report")


def _fit_missing_users(
    store: Store, model: Model, penalty: float
) -> tuple[Lookup, Model]:
    """Return the user selected for each new position and a model holding the fitted rows."""
    selected_users = Lookup.of(
        best_supported(fold_in(*read_rating_tables(store), model, penalty)), "pos"
    )
    return selected_users, Model.from_rows(
        selected_users.table.select("pos", "w", "v"), model.k, model.loss
    )


def _build_rollback_report(
    store: Store, restored_model: Model, added: Model, seed: int
) -> DataFrame:
    """Build and materialize the report, summarizing each candidate pool in the task that ranked it."""
    previous_recs_df = store.read("recommendations").withColumnRenamed("rec", "former")
    all_users_df = store.read("users").select("user_id").distinct()
    # Aggregate to one row per user for ranking, since a user may have several stored lists.
    recs_by_user_df = previous_recs_df.groupBy("user_id").agg(
        *named_columns(stored="collect_list(coalesce(former, array()))")
    )
    lists = sample_recommendations(
        rankings(store, restored_model, carried=recs_by_user_df), seed
    )
    lists = build_new_position_flags(added).join(
        lists.select("user_id", "pos", "pool", "rec", "stored"), "left"
    )
    lists = lists.selectExpr("* EXCEPT (stored)", "explode_outer(stored) AS former")
    ranked_df = materialize(_summarize_pools(lists.filter("user_id IS NOT NULL")))
    unranked_users_df = materialize(
        all_users_df.join(ranked_df, "user_id", "left_anti")
    )
    unranked_users_df = unranked_users_df.join(
        previous_recs_df.select("user_id"), "user_id", "left"
    )
    unranked_lists_df = lists.limit(0).unionByName(
        unranked_users_df, allowMissingColumns=True
    )
    return ranked_df.union(materialize(_summarize_pools(unranked_lists_df)))


def _summarize_pools(lists: DataFrame) -> DataFrame:
    origin_expr = first_failure("archive", none="pos IS NULL", fitted="is_new")
    return lists.selectExpr(
        "user_id",
        f"{origin_expr} AS origin",
        "coalesce(array_size(pool), 0) AS pool_size",
        "get(pool, 0) AS best_movie_id",
        "coalesce(array_size(array_intersect(pool, former)), 0) AS still_eligible",
        "coalesce(rec, array()) AS rec",
    )
