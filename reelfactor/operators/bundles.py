"""Serialization and routing of model rows to and from training tasks.

The model is hash-partitioned by feature position. All data exchanged between one model partition
(``part``) and one block of examples (``holder``) is shuffled as a single row, a *bundle*, rather
than as one row per position.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelfactor.operators.arrow_lists import from_matrix, to_matrix
from reelfactor.operators.packs import deserialize_packs

BUNDLE_SCHEMA = "part int, holder int, bundle binary"
DELTA_SCHEMA = "pos bigint, moves array<double>, shards bigint, examples bigint"

# Use a prime so that positions with a common stride still spread across all partitions.
_HASH_MODULUS = 1_000_003
_HASH_MULTIPLIER = 618_041


class Rows(NamedTuple):
    """Feature positions and numeric ``columns``, each with one element per position."""

    pos: np.ndarray
    columns: np.ndarray

    def take(self, places: np.ndarray) -> Rows:
        return Rows(self.pos[places], self.columns.take(places, axis=1))


def partition_id_expr(pos: str, parts: int) -> str:
    """Return SQL for a position's partition ID. Must match :func:`bundle_by_partition`."""
    return f"int(pmod({pos}, {_HASH_MODULUS}L) * {_HASH_MULTIPLIER} % {_HASH_MODULUS} % {parts})"


def bundle_by_partition(rows: Rows, holder: int, parts: int) -> pa.Table:
    """Group a block's rows into one bundle per model partition."""
    partition_ids = rows.pos % _HASH_MODULUS * _HASH_MULTIPLIER % _HASH_MODULUS % parts
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return _build_bundle_table(
        unique_ids,
        np.full(len(unique_ids), holder),
        map(rows.take, np.split(order, starts[1:])),
    )


def requests(block: pa.Table, parts: int) -> pa.Table:
    """Build weight requests: bundles with only the distinct positions in a block's packs."""
    positions = (
        pa.chunked_array(pack.slot_pos for pack in deserialize_packs(block))
        .unique()
        .sort()
        .to_numpy()
    )
    return bundle_by_partition(
        Rows(positions, np.empty((0, len(positions)))), block["block"][0].as_py(), parts
    )


def serve_weight_requests(
    request_bundles: pa.Table, weights: pa.Table, k: int
) -> pa.Table:
    """Return the weights for each request to a partition, omitting positions not in the model."""
    model_rows = weight_rows(weights.sort_by("pos"), k)

    def lookup_weights(requested_pos: np.ndarray) -> Rows:
        indices = np.searchsorted(model_rows.pos, requested_pos)
        in_bounds = indices < len(model_rows.pos)
        return model_rows.take(
            indices[in_bounds][
                model_rows.pos[indices[in_bounds]] == requested_pos[in_bounds]
            ]
        )

    responses = (
        lookup_weights(_deserialize_bundle(bundle).pos)
        for bundle in request_bundles["bundle"]
    )
    return _build_bundle_table(
        request_bundles["part"].to_numpy(),
        request_bundles["holder"].to_numpy(),
        responses,
    )


def weight_rows(weights: pa.Table, k: int) -> Rows:
    """Convert bundles or plain (pos, w, v) rows to :class:`Rows` with columns w, v1, ..., vk."""
    if not len(weights):
        return Rows(np.empty(0, np.int64), np.empty((k + 1, 0)))
    if "bundle" in weights.column_names:
        return _concat_bundles(weights)
    columns = np.vstack([weights["w"].to_numpy(), to_matrix(weights["v"], k).T])
    return Rows(weights["pos"].to_numpy(), columns)


def summed(moves: pa.Table) -> pa.Table:
    """Sum a partition's delta bundles into one row per position."""
    pos, columns = _concat_bundles(moves.sort_by("holder"))
    encoded_pos = pa.array(pos).dictionary_encode()
    unique_pos = encoded_pos.dictionary.to_numpy()
    indices = encoded_pos.indices.to_numpy().astype(np.intp)
    return to_deltas_table(
        Rows(unique_pos, np.stack([np.bincount(indices, column) for column in columns]))
    )


def to_deltas_table(rows: Rows) -> pa.Table:
    """Convert deltas followed by shard and example counts to a :data:`DELTA_SCHEMA` table."""
    *deltas, shard_counts, example_counts = rows.columns
    return pa.table(
        {
            "pos": rows.pos,
            "moves": from_matrix(np.column_stack(deltas)),
            "shards": shard_counts.astype(np.int64),
            "examples": example_counts.astype(np.int64),
        }
    )


def _build_bundle_table(
    parts: np.ndarray, block_ids: np.ndarray, contents: Iterable[Rows]
) -> pa.Table:
    return pa.table(
        {
            "part": pa.array(parts, pa.int32()),
            "holder": pa.array(block_ids, pa.int32()),
            "bundle": pa.array(
                [_serialize_bundle(rows) for rows in contents], pa.binary()
            ),
        }
    )


def _concat_bundles(bundles: pa.Table) -> Rows:
    return Rows(*map(np.hstack, zip(*map(_deserialize_bundle, bundles["bundle"]))))


def _serialize_bundle(rows: Rows) -> bytes:
    """Compress rows losslessly, grouping bytes by significance to improve the compression ratio."""
    words = np.vstack([rows.pos, rows.columns.view(np.int64)])
    byte_planes = (
        words.ravel().view(np.uint8).reshape(*words.shape, 8).transpose(0, 2, 1)
    )
    return struct.pack("qq", *words.shape) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def _deserialize_bundle(bundle: pa.BinaryScalar) -> Rows:
    buffer = bundle.as_buffer()
    num_columns, num_rows = struct.unpack_from("qq", buffer)
    byte_planes = pa.decompress(
        buffer[struct.calcsize("qq") :], 8 * num_columns * num_rows, "zstd"
    )
    word_bytes = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(num_columns, 8, num_rows)
        .transpose(0, 2, 1)
    )
    words = word_bytes.ravel().view(np.int64).reshape(num_columns, num_rows)
    return Rows(words[0], words[1:].view(np.float64))
