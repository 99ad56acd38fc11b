"""Helpers for comparing a job's output with the result of its reference SQL query."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from reelfactor.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            row, expected_row
        ), f"{row} != {expected_row} in {actual.column_names}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> zip:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return zip(*table.sort_by(sort_keys).to_pydict().values())


def _is_close(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return False
