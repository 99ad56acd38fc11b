"""Conversions between Arrow list columns and NumPy, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_values(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_lengths().to_numpy().astype(np.int64)


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each of ``values`` stands in ``known``, or -1. Hashing beats a binary search here."""
    return (
        pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy().astype(np.int64)
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_values(lists).reshape(-1, width)


def from_matrix(matrix: np.ndarray, keep: np.ndarray | None = None) -> pa.ListArray:
    """One list per row, holding all its elements or those marked in ``keep``."""
    if keep is None or keep.all():
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        values = matrix.ravel()
    else:
        offsets = np.append(0, keep.sum(axis=1).cumsum())
        values = matrix[keep]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
