"""Feature array validation and arithmetic on short, fixed-length vectors."""

from __future__ import annotations

from collections.abc import Callable

from reelfactor.functions.numbers import all_finite


def has_null(values: str) -> str:
    """Check whether an integer array contains a null element."""
    return f"(array_size(array_compact({values})) < array_size({values}))"


def has_duplicates(values: str) -> str:
    return f"(array_size(array_distinct({values})) < array_size({values}))"


def well_formed(indices: str = "pos", values: str = "val") -> str:
    """Check that a sparse vector has one finite value per unique index >= 0. Never null."""
    # array_min ignores null indices, so rely on array_contains returning null to catch them.
    return (
        f"coalesce(array_size({indices}) = array_size({values}) AND {all_finite(values)}"
        f" AND NOT array_contains({indices}, -1L) AND coalesce(array_min({indices}), 0) >= 0"
        f" AND NOT {has_duplicates(indices)}, false)"
    )


def is_valid_dense(features: str, num_features: int) -> str:
    """Check that a dense vector has exactly ``num_features`` values, all finite. Never null."""
    return f"({all_finite(features)} AND array_size({features}) = {num_features})"


def vector(length: int, element_fn: Callable[[int], str]) -> str:
    """Build an unrolled array expression, which supports codegen, unlike ``transform``."""
    return f"array({', '.join(element_fn(index) for index in range(length))})"


def dot(left: str, right: str, length: int) -> str:
    return f"({' + '.join(f'{left}[{index}] * {right}[{index}]' for index in range(length))})"


def factor_columns(factors: str, k: int, prefix: str = "v") -> list[str]:
    """Build select expressions that expand an array of ``k`` factors into columns v1, v2, etc."""
    return [f"get({factors}, {index}) AS {prefix}{index + 1}" for index in range(k)]
