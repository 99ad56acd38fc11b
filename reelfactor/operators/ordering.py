"""Global running totals and row numbers, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.functions.numbers import constant_array
from reelfactor.scratch import materialize, materialize_with_metrics

_IDS_PER_PARTITION = 2**33


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], **value_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add a column per keyword with the inclusive running total of its integer expression.

    ``order_by`` lists SQL expressions that must sort the rows ascending without ties. The rows are
    range-partitioned and summed within each partition. One subtotal per partition is collected to
    the driver to compute the partition offsets. Returns the DataFrame and the grand totals.
    """
    window = f"OVER (PARTITION BY _range ORDER BY {', '.join(order_by)}"
    partial_sums = (
        df.repartitionByRange(*map(F.expr, order_by))
        .selectExpr("*", "spark_partition_id() AS _range")
        .selectExpr(
            "*",
            f"lead(_range) {window}) IS NULL AS _ends_range",
            *(
                f"sum({expr}) {window} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name, expr in value_exprs.items()
            ),
        )
    )
    partial_sums, metrics = materialize_with_metrics(
        partial_sums,
        ends=f"collect_list(if(_ends_range, struct(_range, {', '.join(value_exprs)}), NULL))",
    )
    last_rows = {row["_range"]: row for row in metrics["ends"]}
    partition_ids = range(max(last_rows, default=0) + 1)
    columns, totals = [], {}
    for name in value_exprs:
        subtotals = (
            last_rows[index][name] if index in last_rows else 0
            for index in partition_ids
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        columns.append(
            f"{name} + {constant_array(offsets, 'bigint')}[_range] AS {name}"
        )
    return partial_sums.selectExpr(*df.columns, *columns), totals


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``number``, the 1-based row number in ``order_by`` order. Also returns the row count."""
    sort_keys = list(map(F.expr, order_by))
    # The id's high bits hold the partition id, and its low bits the row index within the partition.
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_id = f"int(_id div {_IDS_PER_PARTITION})"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    subtotals = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, total = accumulate(subtotals, initial=0)
    row_number = f"{constant_array(offsets, 'bigint')}[{partition_id}] + _id % {_IDS_PER_PARTITION} + 1"
    return indexed_df.selectExpr(*df.columns, f"{row_number} AS number"), total
