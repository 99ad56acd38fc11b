"""Jobs that create, convert, import and export models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions.features import factor_columns
from reelfactor.functions.losses import SQUARED
from reelfactor.operators.flat_layout import flatten, pack_blocks, unpack_blocks
from reelfactor.operators.model import grow, initialize, normalize
from reelfactor.operators.users import compute_feature_space
from reelfactor.sources.models import (
    INPUT_MODELS,
    load_current_model,
    build_invalid_weights_report,
    load_model,
    build_publish_changes,
    save_model,
    stage_model_rows,
)
from reelfactor.sources.schemas import ARCHIVE_FACTORS
from reelfactor.sources.store import MetadataEntry, Replace, Store
from reelfactor.steps.views import rejected_blocks
from reelfactor.tasks import run_concurrently


def fm_init(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "initial",
    k: int = 4,
    loss: str = SQUARED,
    seed: int = 0,
) -> DataFrame:
    """Publish a randomly initialized model covering the full feature space."""
    store = Store(spark, data_dir, store_dir)
    width = compute_feature_space(store.read("users"), store.read("movies")).width
    store.commit(
        "initialize",
        *build_publish_changes(initialize(spark, width, k, loss, seed), name),
    )
    return load_current_model(store, name).spread()


def fm_grow(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
    seed: int = 0,
) -> DataFrame:
    """Publish a new model version with randomly initialized weights for any missing users."""
    store = Store(spark, data_dir, store_dir)
    model, added = grow(load_current_model(store, name), store.read("users"), seed)
    if added.rows:
        store.commit(
            "grow",
            *build_publish_changes(model, name),
            *build_invalid_weights_report(store, name),
        )
    return added.join(model.spread(), "left").selectExpr(
        "pos", "is_new IS NOT NULL AS is_new", "* EXCEPT (pos, is_new)"
    )


def l2_normalize(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """L2-normalize a model's factors and its linear weights (including the intercept) separately."""
    return normalize(
        load_current_model(Store(spark, data_dir, store_dir), name)
    ).spread()


def model_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "archived",
) -> DataFrame:
    """Publish the model archived in ``flat_weights`` under ``name``.

    Invalid blocks are written to ``rejected_blocks``. Nothing is published if no block is valid.
    """
    store = Store(spark, data_dir, store_dir)
    weights = unpack_blocks(store.read("flat_weights"), ARCHIVE_FACTORS)
    publish_changes, staged_rejects = run_concurrently(
        spark,
        lambda: stage_model_rows(store, weights, ARCHIVE_FACTORS, SQUARED, name),
        lambda: store.stage(rejected_blocks(store)),
    )
    store.commit("import", *publish_changes, staged_rejects)
    if not publish_changes:
        return weights.selectExpr("pos", "w", *factor_columns("v", ARCHIVE_FACTORS))
    return load_current_model(store, name).spread()


def model_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    block_size: int = 1024,
) -> DataFrame:
    """Archive the rating model before retraining, overwriting ``flat_weights``.

    ``compare_models`` uses the archive as its baseline, and ``model_import`` restores it.
    """
    store = Store(spark, data_dir, store_dir)
    blocks = pack_blocks(load_current_model(store, k=ARCHIVE_FACTORS), block_size)
    store.commit("archive", Replace("flat_weights", blocks))
    return store.read("flat_weights")


def model_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "rating",
) -> DataFrame:
    """Publish a model in the flat interchange format as ``flat_<name>``, and read it back.

    The previous version stays current until the new one is committed, and remains readable after.
    """
    store = Store(spark, data_dir, store_dir)
    model = load_current_model(store, name)
    table = f"flat_{name}"
    store.commit(
        "flatten",
        Replace(table, flatten(model)),
        MetadataEntry(table, model.description()),
    )
    return Store(spark, root=store.root).read(table)


def model_roundtrip(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save each stored model under ``saved_models/<name>``, and return the reloaded weights."""
    store = Store(spark, data_dir, store_dir)

    def save_and_reload(name: str) -> DataFrame:
        model = load_current_model(store, name)
        path = f"{store.root}/saved_models/{name}"
        save_model(model, path)
        loaded = load_model(spark, path, k=model.k)
        return loaded.rows().selectExpr(
            f"'{name}' AS model_name",
            "*",
            f"{loaded.k} AS k",
            f"'{loaded.loss}' AS loss",
            f"{loaded.width}L AS model_width",
        )

    model_dfs = run_concurrently(
        spark, *(partial(save_and_reload, name) for name in INPUT_MODELS)
    )
    return reduce(DataFrame.union, model_dfs)
