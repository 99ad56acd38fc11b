"""Whole shards of examples packed into compact arrays, built once for all training rounds."""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelfactor.operators.arrow_lists import list_values, list_lengths
from reelfactor.operators.model import INTERCEPT_POS

PACK_SCHEMA = "block int, pack int, arrays binary"


class ExamplePack(NamedTuple):
    """Examples sorted by shard and id, each flattened to *entries*: the intercept, then features.

    Each shard has its own copy of every position it uses, called a *slot*. An entry stores its
    ``slot`` index and a dictionary ``code`` into the distinct ``values``. ``sizes`` and ``slots``
    hold the example and slot counts for each of the ``shards``.
    """

    shards: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    slot_pos: np.ndarray
    label: np.ndarray
    held_out: np.ndarray
    length: np.ndarray
    slot: np.ndarray
    code: np.ndarray
    values: np.ndarray


def packed(examples: pa.Table) -> pa.Table:
    """Serialize the examples of one pack into a single row."""
    examples = examples.sort_by([("shard", "ascending"), ("example_id", "ascending")])
    shards, sizes = np.unique(examples["shard"].to_numpy(), return_counts=True)
    feature_counts = list_lengths(examples["pos"])
    offsets = feature_counts.cumsum() - feature_counts
    entry_counts = feature_counts + 1
    positions, pos_codes = _dictionary_encode(
        np.insert(list_values(examples["pos"]), offsets, INTERCEPT_POS)
    )
    values, value_codes = _dictionary_encode(
        np.insert(list_values(examples["val"]), offsets, 1.0)
    )
    shard_indices = np.arange(len(shards)).repeat(sizes)
    slot_keys, slot_indices = _dictionary_encode(
        (shard_indices * len(positions)).repeat(entry_counts) + pos_codes
    )
    slot_shard_indices, slot_pos_codes = np.divmod(slot_keys, len(positions))
    pack = ExamplePack(
        shards=shards,
        sizes=sizes,
        slots=np.bincount(slot_shard_indices),
        slot_pos=positions[slot_pos_codes],
        label=examples["label"].to_numpy(),
        held_out=examples["held_out"].to_numpy(),
        length=entry_counts.astype(np.min_scalar_type(entry_counts.max())),
        slot=slot_indices,
        code=value_codes,
        values=values,
    )
    keys = examples.select(["block", "pack"]).slice(0, 1)
    return keys.append_column("arrays", pa.array([pickle.dumps(tuple(pack))]))


def deserialize_packs(rows: pa.Table) -> list[ExamplePack]:
    """Deserialize the packs in ``rows``, sorted by pack id for a deterministic order."""
    order = np.argsort(rows["pack"].to_numpy())
    return [
        ExamplePack(*pickle.loads(rows["arrays"][index].as_buffer()))
        for index in order.tolist()
    ]


def _dictionary_encode(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct items and each item's index into them, in the smallest dtype."""
    encoded = pa.array(items).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return (
        distinct,
        rank.astype(np.min_scalar_type(len(distinct)))[encoded.indices.to_numpy()],
    )
