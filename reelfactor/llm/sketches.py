"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Each round hashes every element of a set to a random bin and value. A bin keeps the minimum value
from the first round that hits it. After as many rounds as there are bins, each further round
assigns the whole set to one bin, which guarantees that every bin is filled. Two sketches match in a
bin with probability equal to the sets' Jaccard similarity, and the number of matching bins
satisfies Chernoff bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from reelfactor.llm.arrays import GOLDEN_GAMMA, hash_to_range, mix64, owners
from reelfactor.llm.shingles import ShingleSets

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters that bound false negatives at the similarity threshold ``percent``.

    A pair exactly at the threshold shares no band with probability at most about ``miss``, and
    fails the bin agreement check with a tenth of that. Both rates drop quickly as similarity rises.
    """

    percent: int = 80
    rows: int = 6
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.rows > 0 and 0 < self.miss < 1):
            raise ValueError(
                "percent must be 1 to 100, rows positive and miss a probability"
            )

    @property
    def bands(self) -> int:
        match_prob = (self.percent / 100) ** self.rows
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-match_prob))
        )

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching bins for a candidate pair, derived from the Chernoff bound."""
        expected = self.percent / 100
        for num_matches in range(1, self.bins if expected < 1 else 0):
            observed = num_matches / self.bins
            kl_divergence = observed * math.log(observed / expected)
            kl_divergence += (1 - observed) * math.log((1 - observed) / (1 - expected))
            if observed >= expected or self.bins * kl_divergence < -math.log(
                self.miss / 10
            ):
                return num_matches
        return self.bins


def similarity_sketches(shingles: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each set.

    Each value packs the round number into the high 32 bits and the hash into the low 32 bits. A set
    is finished once its bins are full, after about ``num_bins * log(num_bins)`` hashes or one round.
    """
    sketches = np.full((len(shingles.sizes), num_bins), _EMPTY_BIN, np.uint64)
    hashes = shingles.hashes
    set_ids = owners(shingles.sizes)
    has_empty_bins = shingles.sizes > 0
    next_round = 0
    while len(hashes):
        # Later rounds never overwrite a value, so rounds can be batched for small sets.
        batch_size = max(1, num_bins * int(has_empty_bins.sum()) // len(hashes))
        phase_end = num_bins if next_round < num_bins else 2 * num_bins
        rounds = np.arange(
            next_round, min(next_round + batch_size, phase_end), dtype=np.uint64
        )[:, None]
        values = mix64(hashes + (rounds + 1) * GOLDEN_GAMMA)
        bin_ids = (
            hash_to_range(values, num_bins)
            if next_round < num_bins
            else rounds.view(np.int64) - num_bins
        )
        values &= 0xFFFFFFFF
        values |= rounds << 32
        np.minimum.at(
            sketches.ravel(), (set_ids * num_bins + bin_ids).ravel(), values.ravel()
        )
        next_round += len(rounds)

        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == _EMPTY_BIN
        )
        is_active = has_empty_bins[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
    return sketches
