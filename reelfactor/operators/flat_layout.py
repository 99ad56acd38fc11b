"""Model interchange format, consisting of two flat arrays.

Array ``w`` holds the *latent factors*, ordered by position. Array ``b`` holds the linear weights
followed by the intercept. Archives split both into (first_pos, w, b) blocks of consecutive
positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.features import vector
from reelfactor.functions.numbers import all_finite, double
from reelfactor.operators.model import INTERCEPT_POS, Model


def flatten(model: Model) -> DataFrame:
    """Return one (array_name, idx, weight) row per element. Missing positions leave index gaps."""
    factors = model.weights.selectExpr(
        "pos", "posexplode(v) AS (factor, weight)"
    ).selectExpr("'w' AS array_name", f"pos * {model.k} + factor AS idx", "weight")
    linear_weights = model.rows().selectExpr(
        "'b'", f"if(pos = {INTERCEPT_POS}, {model.width}L, pos)", "w"
    )
    return factors.union(linear_weights)


def pack_blocks(model: Model, block_size: int) -> DataFrame:
    """Split the model into blocks at every position gap and every multiple of ``block_size``."""
    # Gaps and islands: position minus row number is constant across consecutive positions.
    run_id_expr = "pos - row_number() OVER (PARTITION BY stretch ORDER BY pos) AS run"
    blocks = (
        model.weights.selectExpr("*", f"pos div {block_size} AS stretch")
        .selectExpr("*", run_id_expr)
        .groupBy("stretch", "run")
        .agg(
            *named_columns(
                first_pos="min(pos)", rows="sort_array(collect_list(struct(pos, w, v)))"
            )
        )
    )
    linear_expr = f"array_append(rows.w, {double(model.intercept)})"
    return blocks.selectExpr("first_pos", "flatten(rows.v) AS w", f"{linear_expr} AS b")


def validate_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Add ``status`` to each block: 'ok' or the first failed check."""
    status = first_failure(
        "ok",
        negative_position="first_pos < 0",
        not_finite=f"NOT ({all_finite('w')} AND {all_finite('b')})",
        length_mismatch=f"array_size(w) != {k}L * (array_size(b) - 1)",
    )
    return blocks.selectExpr("*", f"{status} AS status")


def unpack_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Unpack the valid blocks into (pos, w, v) model rows.

    Positions, including the intercept, are deduplicated in favor of the lowest ``first_pos``.
    """
    row_expr = f"""if(
        i = array_size(b) - 1,
        named_struct('pos', {INTERCEPT_POS}L, 'w', weight, 'v', CAST(array() AS array<double>)),
        named_struct('pos', first_pos + i, 'w', weight, 'v', slice(w, i * {k} + 1, {k})))"""
    factors_expr = vector(k, lambda index: f"min_by(get(v, {index}), first_pos)")
    return (
        validate_blocks(blocks, k)
        .filter("status = 'ok'")
        .selectExpr("first_pos", f"inline(transform(b, (weight, i) -> {row_expr}))")
        .groupBy("pos")
        .agg(
            *named_columns(
                w="min_by(w, first_pos)",
                v=f"if(pos = {INTERCEPT_POS}, array(), {factors_expr})",
            )
        )
    )
