"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' shingle sets.

One-permutation hashing (Li, Owen and Zhang, 2012) bins each shingle hash once and keeps each bin's
minimum. Optimal densification (Shrivastava, 2017) fills the empty bins. Only the low-order bits of
each bin are stored, and the estimate is corrected for random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfactor.llm.arrays import GOLDEN_GAMMA, hash_to_range, list_array, mix64, owners
from reelfactor.llm.columns import let, quote_identifier, sanitize_text
from reelfactor.llm.shingles import SHINGLE_WORDS, ShingleSets, shingle_sets
from reelfactor.llm.workers import apply_in_chunks

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values with ``bits`` bits each (128 bytes by default)."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and bins fill 64-bit words"
            )

    def add(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a column with the fingerprint of each full text, packed into an array of bigints.

        The fingerprint depends only on the text, so identical texts get identical fingerprints.
        Null texts and texts without words get a fingerprint with every bit set. An existing
        ``output_col`` column is overwritten, and empty input produces empty output.
        """
        return docs.withColumn(
            output_col,
            apply_in_chunks(self._pack, sanitize_text(text_col), "array<bigint>"),
        )

    def similarity(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprint columns. Null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        signed_mask = int(np.uint64(low_bit_mask).view(np.int64))
        or_reduced = " | ".join(
            f"shiftrightunsigned(gap, {shift})" for shift in range(self.bits)
        )
        word_mismatches = let(
            f"bit_count(({or_reduced}) & {signed_mask}L)", gap="a ^ b"
        )
        mismatch_counts = f"zip_with({quote_identifier(left_col)}, {quote_identifier(right_col)}, (a, b) -> {word_mismatches})"
        total_mismatches = (
            f"aggregate({mismatch_counts}, 0, (total, part) -> total + part)"
        )
        # Expected number of mismatched bins for unrelated texts.
        expected_mismatches = self.bins * (1 - 2**-self.bits)
        return F.expr(
            let(
                f"if(n > {expected_mismatches}D, 0D, 1 - n / {expected_mismatches}D)",
                n=total_mismatches,
            )
        )

    def _pack(self, texts: pa.Array) -> pa.ListArray:
        minima = densify(bin_minima(shingle_sets(texts, self.shingle_words), self.bins))
        bit_fields = (minima & np.uint64(2**self.bits - 1)).reshape(-1, 64 // self.bits)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)[::-1]
        packed_words = np.bitwise_or.reduce(bit_fields << shifts, axis=1).view(np.int64)
        return list_array(
            packed_words, np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
        )


def as_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as a lowercase hexadecimal string."""
    hex_words = f"transform({quote_identifier(fingerprint_col)}, word -> lpad(hex(word), 16, '0'))"
    return F.expr(f"lower(array_join({hex_words}, ''))")


def bin_minima(shingles: ShingleSets, num_bins: int) -> np.ndarray:
    """Return the minimum hash per bin, one row per shingle set. Hashes are binned by their high bits."""
    minima = np.full(len(shingles.sizes) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima,
        owners(shingles.sizes) * num_bins + hash_to_range(shingles.hashes, num_bins),
        shingles.hashes,
    )
    return minima.reshape(-1, num_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first occupied bin in its probe sequence.

    The sequence depends only on the bin index, so two texts copy from the same bin where possible.
    Copied values are rehashed with the target bin index. Otherwise a short text would repeat a few
    low-order bit patterns across its bins, causing correlated collisions with unrelated texts.
    """
    num_bins = minima.shape[1]
    occupied = minima != _EMPTY_BIN
    dense = minima.copy()
    rows, empty_bins = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    num_attempts = 0
    while len(rows):
        attempts = num_attempts + np.arange(
            np.clip(_PROBE_BATCH_SIZE // len(rows), 1, num_bins)
        )
        probed_bins = probe(empty_bins[:, None], attempts, num_bins)
        hits = occupied[rows[:, None], probed_bins]
        found = hits.any(axis=1)
        source_bins = probed_bins[found, hits[found].argmax(axis=1)]
        salted_hashes = (
            minima[rows[found], source_bins]
            + empty_bins[found].astype(np.uint64) * GOLDEN_GAMMA
        )
        dense[rows[found], empty_bins[found]] = mix64(salted_hashes)
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        num_attempts = num_attempts + len(attempts)
    return dense


def probe(empty_bins: np.ndarray, attempts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the bin index to probe for each empty bin and attempt number."""
    return hash_to_range(
        mix64((attempts * num_bins + empty_bins + 1).astype(np.uint64) * GOLDEN_GAMMA),
        num_bins,
    )
