"""Segment-level caching, so each worker tokenizes a distinct word once rather than per occurrence.

Texts are split into segments at boundaries that no token can span. The boundaries depend on the
tokenizer and are defined by a lookup table indexed by the bytes before and after each position.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfactor.llm.arrays import binary_array, list_array, python_values, text_bytes

SEGMENT_CHUNK_SIZE = 3 * 2**20
CACHE_BYTES = 2**25
_CACHE_MISS_BATCH_SIZE = 2**13


def read_model(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class SegmentCache:
    """Applies a per-segment function to whole texts and caches the results in Arrow arrays."""

    def __init__(
        self,
        split_table: np.ndarray,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        limit: int = CACHE_BYTES,
    ):
        self._cuts = split_table.ravel()
        self._compute = compute
        self._limit = limit
        self._segments = pa.array([], pa.binary())
        self._results = pa.array([], kind)
        self._reused = np.zeros(0, bool)

    def results(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results for ``texts`` and each text's offset into them."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        results = self._of_distinct(segments.dictionary).take(segments.indices)
        return results, np.searchsorted(segment_offsets, text_offsets)

    def concatenated(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate list-valued segment results into one list per text."""
        lists, offsets = self.results(texts)
        return list_array(lists.values, lists.offsets.to_numpy()[offsets])

    def _of_distinct(self, segments: pa.Array) -> pa.Array:
        while self._segments.nbytes + self._results.nbytes > self._limit:
            self._forget_unused()
        # Build the hash table on the smaller side to limit its size.
        matches = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        self._reused |= matches >= 0
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        words = python_values(misses.cast(pa.string()))
        computed = [
            pa.array(
                self._compute(words[start : start + _CACHE_MISS_BATCH_SIZE]),
                self._results.type,
            )
            for start in range(0, len(words), _CACHE_MISS_BATCH_SIZE)
        ]
        self._segments = pa.concat_arrays([self._segments, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        self._reused = np.append(self._reused, np.zeros(len(misses), bool))
        return self._results.take(cache_indices)

    def _forget_unused(self) -> None:
        self._segments = self._segments.filter(self._reused)
        self._results = self._results.filter(self._reused)
        self._reused = np.zeros(len(self._segments), bool)
