"""An index file that uses minimal perfect hashing to look up any key in a fixed number of reads.

Keys are 128-bit hashes, split into a bucket hash and a fingerprint. As in "hash, displace and
compress" (Belazzougui et al., 2009), the bucket hash selects a small bucket, whose pilot value maps
its keys to slots without collisions. There are as many slots as keys. Each slot stores its key's
fingerprint, so lookups can detect keys that are not in the index.

The file is little-endian: the number of keys, a 32-bit pilot per bucket, then the slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelfactor.llm.arrays import GOLDEN_GAMMA, hash_to_range, mix64
from reelfactor.llm.files import read_ranges

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_COUNT, _PILOT = np.dtype("<u8"), np.dtype("<i4")
_KEYS_PER_BUCKET = 2
_MAX_PILOTS = 2**17


def build_index(bucket_hashes: np.ndarray, entries: np.ndarray) -> bytes:
    """Build a serialized index from the keys' bucket hashes and :data:`SLOT_DTYPE` entries."""
    pilots = find_pilots(bucket_hashes, entries["fingerprint"])
    key_pilots = pilots[_assign_buckets(bucket_hashes, len(bucket_hashes))]
    slots = np.empty_like(entries)
    slots[
        compute_slots(
            bucket_hashes, entries["fingerprint"], key_pilots, len(bucket_hashes)
        )
    ] = entries
    return (
        np.array(len(bucket_hashes), _COUNT).tobytes()
        + pilots.tobytes()
        + slots.tobytes()
    )


def probe_index(
    file: pa.NativeFile, bucket_hashes: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot entries and a fingerprint match mask, using two small reads per key."""
    n_keys = int(_read_items(file, 0, _COUNT, np.zeros(1, np.int64))[0])
    pilots = _read_items(
        file, _COUNT.itemsize, _PILOT, _assign_buckets(bucket_hashes, n_keys)
    )
    slots_offset = _COUNT.itemsize + _PILOT.itemsize * _bucket_count(n_keys)
    entries = _read_items(
        file,
        slots_offset,
        SLOT_DTYPE,
        compute_slots(bucket_hashes, fingerprints, pilots, n_keys),
    )
    return entries, entries["fingerprint"] == fingerprints


def find_pilots(bucket_hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket, starting with the largest buckets.

    Each pilot is tried on all buckets of one size at once. Filling the last free slots would take
    many attempts, so a single-key bucket encodes its slot directly in its pilot.
    """
    n_keys = len(bucket_hashes)
    buckets = _assign_buckets(bucket_hashes, n_keys)
    bucket_order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)[buckets[bucket_order]]
    pilots = np.zeros(_bucket_count(n_keys), _PILOT)
    occupied = np.zeros(n_keys, bool)
    slot_to_key = np.zeros(n_keys, np.int64)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = bucket_order[sizes == size].reshape(-1, size)
        for pilot in range(_MAX_PILOTS):
            slots = compute_slots(
                bucket_hashes[pending], fingerprints[pending], np.array([pilot]), n_keys
            )
            # When keys collide on a slot only one write survives, so reading back detects the rest.
            slot_to_key[slots] = pending
            placed = (~occupied[slots] & (slot_to_key[slots] == pending)).all(axis=1)
            occupied[slots[placed]] = True
            pilots[buckets[pending[placed, 0]]] = pilot
            pending = pending[~placed]
            if not len(pending):
                break
        else:
            raise ValueError("the keys of an index must be distinct")
    pilots[buckets[bucket_order[sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots


def compute_slots(
    bucket_hashes: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    displaced = mix64(
        bucket_hashes ^ mix64(fingerprints + pilots.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return np.where(pilots < 0, ~pilots, hash_to_range(displaced, n_keys))


def _bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def _assign_buckets(bucket_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return hash_to_range(mix64(bucket_hashes), _bucket_count(n_keys))


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    offsets = (base_offset + indices * dtype.itemsize).tolist()
    items = dict(read_ranges(file, offsets, [dtype.itemsize] * len(offsets)))
    return np.frombuffer(b"".join(map(items.get, range(len(offsets)))), dtype)
