"""Loading, publishing and saving models."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.losses import LOGISTIC, SQUARED
from reelfactor.functions.numbers import all_finite, is_finite
from reelfactor.operators.model import INTERCEPT_POS, SUMMARY_AGGREGATES, Model
from reelfactor.sources.store import Change, MetadataEntry, Replace, Store, Upsert

# Number of factors and loss function of each input model, since the input tables store neither.
INPUT_MODELS = {"rating": (5, SQUARED), "like": (4, LOGISTIC), "dense": (4, LOGISTIC)}

_SAVED = "saved"


def load_current_model(
    store: Store, name: str = "rating", k: int | None = None
) -> Model:
    """Load the latest published version of a model, falling back to the input tables.

    Raises ``ValueError`` if ``k`` is given and the model has a different number of factors.
    """
    metadata = get_model_metadata(store, name)
    if metadata is not None:
        model = Model(store.read(f"{name}_model"), **metadata["model"])
    elif name in INPUT_MODELS:
        model = _load_input_model(store, name)
    else:
        raise FileNotFoundError(f"no complete model {name!r} under {store.root}")
    if k is not None and model.k != k:
        raise ValueError(f"model {name!r} has k={model.k}, not k={k}")
    return model


def get_model_metadata(store: Store, name: str) -> dict[str, Any] | None:
    """Return the metadata of the latest published version, or None if there is none."""
    return store.note(f"{name}_model")


def build_publish_changes(
    model: Model, name: str = "rating", **details: Any
) -> list[Change]:
    """Build the changes that make ``model`` the current version, with ``details`` in its metadata."""
    return [
        Replace(f"{name}_model", model.weights),
        _build_model_metadata(model, name, details),
    ]


def build_revision_changes(
    store: Store, model: Model, updates: Model, **details: Any
) -> list[Change]:
    """Build the changes that publish the rating ``model`` incrementally.

    ``model`` must differ from the current version only by the rows in ``updates``. Only those rows
    are upserted if a full model is already published; otherwise the full model is written.
    """
    if get_model_metadata(store, "rating") is None:
        return build_publish_changes(model, **details)
    return [
        Upsert("rating_model", updates.weights, "pos"),
        _build_model_metadata(model, "rating", details),
    ]


def stage_model_rows(
    store: Store, weights: DataFrame, k: int, loss: str, name: str
) -> list[Change]:
    """Stage valid rows (pos, w, v) in one pass, and return the changes that publish them as a model.

    Returns an empty list if there are no rows.
    """
    observation = Observation()
    observed = weights.observe(
        observation, *named_columns(rows="count(*)", **SUMMARY_AGGREGATES)
    )
    staged = store.stage(Replace(f"{name}_model", observed.filter("pos >= 0")))
    summary = dict(observation.get)
    if not summary.pop("rows"):
        return []
    return [
        staged,
        _build_model_metadata(Model(weights, k=k, loss=loss, **summary), name, {}),
    ]


def build_invalid_weights_report(store: Store, name: str = "rating") -> list[Change]:
    """Build the change that records invalid rows dropped on load. Published models have none."""
    if get_model_metadata(store, name) is not None:
        return []
    weights = store.read("base_weights").union(store.read("user_weights"))
    validated = weights.selectExpr(
        "*", f"{_invalid_weight_reason_expr(name)} AS reason"
    )
    invalid_weights = validated.filter(f"model_name = '{name}' AND reason != 'none'")
    return [Replace(f"damaged_{name}_weights", invalid_weights)]


def save_model(model: Model, path: str) -> None:
    """Save a model to ``path``. Saving again adds a version and keeps the earlier ones."""
    Store(model.weights.sparkSession, root=path).commit(
        "save", *build_publish_changes(model, _SAVED)
    )


def load_model(spark: SparkSession, path: str, k: int | None = None) -> Model:
    """Load the latest committed model under ``path``, raising ``ValueError`` if rows are missing."""
    return verify_model(load_current_model(Store(spark, root=path), _SAVED, k))


def verify_model(model: Model) -> Model:
    """Validate a stored model's row count and factor lengths against its metadata."""
    counts = model.weights.selectExpr(
        "count(*)", f"count_if(array_size(v) = {model.k})"
    ).first()
    if tuple(counts) != (model.positions, model.positions):
        raise ValueError(
            f"the model is incomplete: {counts[1]} sound rows of {counts[0]}, not {model.positions}"
        )
    return model


def _build_model_metadata(
    model: Model, name: str, details: dict[str, Any]
) -> MetadataEntry:
    return MetadataEntry(f"{name}_model", {"model": model.description(), **details})


def _load_input_model(store: Store, name: str) -> Model:
    """Load a model from the valid input rows, preferring ``base_weights`` on position conflicts."""
    base_df, user_df = (
        store.read(table).filter(
            f"model_name = '{name}' AND {_invalid_weight_reason_expr(name)} = 'none'"
        )
        for table in ("base_weights", "user_weights")
    )
    weights = base_df.unionByName(user_df.join(base_df, "pos", "left_anti")).drop(
        "model_name"
    )
    return Model.from_rows(weights, *INPUT_MODELS[name])


def _invalid_weight_reason_expr(name: str) -> str:
    k, _ = INPUT_MODELS[name]
    return first_failure(
        "none",
        bad_position=f"pos < {INTERCEPT_POS}",
        bad_weight=f"NOT {is_finite('w')}",
        bad_factors=f"pos != {INTERCEPT_POS} AND NOT ({all_finite('v')} AND array_size(v) = {k})",
    )
