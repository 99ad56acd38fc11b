"""Add per-group aggregates to rows, using a salted join to handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns

_SALT_BUCKETS = 64


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, *, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would shuffle an entire group to one task. Instead, the totals are
    pre-aggregated and joined back on the key and a salt hashed from ``salt_by``. A bitmask tracks
    the salts each group uses, so its totals are replicated at most once per row. ``df`` is
    evaluated twice, and rows with a null key are dropped.
    """
    salted_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {_SALT_BUCKETS})) AS _salt"
    )
    totals_df = salted_df.groupBy(key).agg(
        *named_columns(_used="bit_or(shiftleft(1L, _salt))", **aggregates)
    )
    used_salts_expr = (
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> getbit(_used, salt) = 1)"
    )
    replicated_df = totals_df.filter(having).selectExpr(
        key, *aggregates, f"explode({used_salts_expr}) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
