"""Word shingle sets for fingerprinting and near-duplicate detection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelfactor.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    owners,
    python_values,
    segment_sums,
)

SHINGLE_WORDS = 5


class ShingleSets(NamedTuple):
    """Each text's distinct 64-bit shingle hashes, concatenated, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash every ``width``-word shingle after ASCII lowercasing and splitting on ASCII whitespace.

    A text with fewer words yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes, word_counts = _word_hashes(texts)
    # Zero-pad each text so shingles never cross into the next one and short texts fill a window.
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * owners(word_counts)] = word_hashes
    windows = padded[:-width].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift - width]

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(sizes)
    offset_deltas = lengths_to_offsets(word_counts + width) - offsets
    hashes = mix64(
        windows[np.arange(offsets[-1]) + np.repeat(offset_deltas[:-1], sizes)]
    )
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return ShingleSets(
        hashes[is_first], segment_sums(is_first.astype(np.int64), offsets)
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    distinct = python_values(encoded.dictionary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = segment_sums(
        is_word.astype(np.int64),
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )
    return hashes[encoded.indices.to_numpy()[is_word]], counts
