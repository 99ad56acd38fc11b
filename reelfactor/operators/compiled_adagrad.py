"""Equivalent of :func:`adagrad.compute_summed_deltas` with a compiled training loop in the JVM.

Within one task, :func:`build_work_table` serializes a block to one row per pack, the Java UDF
``TrainPack`` trains on each row, and :func:`sum_block_deltas` aggregates the results. Arrays are
encoded as little-endian bytes: doubles, or unsigned integers followed by a four-byte item size.

A row's ``moves`` field holds the columns of :func:`adagrad.compute_summed_deltas`, with one element
per slot followed by one each for the training and validation sets. ``places`` holds their indices
into ``positions``, which is set only on the last row of a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelfactor.functions.losses import PROBABILITY_EPSILON, SQUARED
from reelfactor.operators import adagrad
from reelfactor.operators.arrow_lists import index_in
from reelfactor.operators.bundles import Rows
from reelfactor.operators.packs import ExamplePack, deserialize_packs

JAVA_CLASS = "reelfactor.operators.TrainPack"

_INTEGER_FIELDS = (
    "bounds",
    "slot",
    "code",
    "training",
    "validation",
    "visits",
    "factor_lengths",
)
_DOUBLE_FIELDS = ("values", "label", "start", "penalties")
_WORK_TYPE = pa.struct(
    dict.fromkeys(_INTEGER_FIELDS + _DOUBLE_FIELDS, pa.binary())
    | {"slots": pa.int32(), "longest": pa.int32()}
    | {"rate": pa.float64(), "margin": pa.float64(), "squared": pa.bool_()}
)
SCHEMA = pa.schema(
    {"holder": pa.int32(), "size": pa.int32(), "work": _WORK_TYPE}
    | dict.fromkeys(("moves", "places", "positions"), pa.binary())
)


def build_work_table(
    block: pa.Table, weights: Rows, spec: adagrad.TrainingPassSpec
) -> pa.Table:
    """Build one row per pack, with the UDF input in ``work``.

    The JVM has no extended precision, so packs that need it are trained here and their deltas
    are stored in ``moves``.
    """
    packs = deserialize_packs(block)
    positions, initial_params = adagrad.initial_parameter_rows(weights, spec)
    positions = np.append(positions, [adagrad.TRAINING, adagrad.VALIDATION])
    slot_indices_by_pack = _slot_rows(packs, positions)
    max_abs_weight = np.abs(initial_params).max(initial=1)
    common_fields = {"holder": block["block"][0].as_py(), "size": len(positions)}

    def build_row(**fields: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([common_fields | fields], SCHEMA)

    rows, overflow_indices = [], []
    for pack_index, pack, slot_indices in zip(
        np.argsort(block["pack"].to_numpy()), packs, slot_indices_by_pack
    ):
        if adagrad.may_overflow(pack.values, pack.label, max_abs_weight):
            overflow_indices.append(pack_index)
        else:
            indices = np.append(
                slot_indices, [len(positions) - 2, len(positions) - 1]
            ).astype(np.int32)
            rows.append(
                build_row(
                    work=_serialize_work(pack, slot_indices, initial_params, spec),
                    places=indices.tobytes(),
                )
            )
    if overflow_indices:
        pos, deltas = adagrad.compute_summed_deltas(
            block.take(overflow_indices), weights, spec
        )
        indices = index_in(pos, positions).astype(np.int32)
        rows.append(build_row(moves=_encode_doubles(deltas), places=indices.tobytes()))
    return pa.Table.from_batches([*rows, build_row(positions=positions.tobytes())])


def sum_block_deltas(
    trained_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Rows, int]]:
    """Yield each block's summed deltas and ID. Rows must be in :func:`build_work_table` order."""
    totals = None
    for batch in trained_batches:
        fields = batch.select(
            ["holder", "size", "moves", "places", "positions"]
        ).columns
        for block_id, size, encoded_deltas, encoded_indices, positions in zip(*fields):
            if positions.is_valid:
                output_mask = totals[-2] > 0
                output_mask[[0, -2, -1]] = (
                    True  # Always emit the intercept, training and validation rows.
                )
                all_rows = Rows(np.frombuffer(positions.as_py(), np.int64), totals)
                yield all_rows.take(np.flatnonzero(output_mask)), block_id.as_py()
                totals = None
                continue
            # Slots missing from the model have index -1, which is safe as they only add zeros.
            indices = np.frombuffer(encoded_indices.as_buffer(), np.int32).astype(
                np.intp
            )
            columns = np.frombuffer(encoded_deltas.as_buffer(), "<f8").reshape(
                -1, len(indices)
            )
            if totals is None:
                totals = np.zeros((len(columns), size.as_py()))
            for total, column in zip(totals, columns):
                np.add.at(total, indices, column)


def _slot_rows(packs: list[ExamplePack], positions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each pack's slots in ``positions``, or -1 where missing.

    Slots are in ascending order, which speeds up the binary search.
    """
    order = positions.argsort()
    sorted_positions = positions[order]
    for pack in packs:
        indices = sorted_positions[:-1].searchsorted(pack.slot_pos)
        yield np.where(sorted_positions[indices] == pack.slot_pos, order[indices], -1)


def _serialize_work(
    pack: ExamplePack,
    slot_indices: np.ndarray,
    start: np.ndarray,
    spec: adagrad.TrainingPassSpec,
) -> dict:
    """Serialize a pack and its slots' initial parameters for the UDF.

    ``visits`` lists the example indices in training order, by shard and then by epoch.
    """
    training_indices, validation_indices = map(
        np.flatnonzero, adagrad.roles(pack, slot_indices >= 0)
    )
    indices_by_shard = np.split(
        training_indices, training_indices.searchsorted(pack.sizes.cumsum())
    )
    epoch_orders = [
        spec.order(epoch, shard, example_indices)
        for shard, example_indices in zip(pack.shards.tolist(), indices_by_shard)
        for epoch in range(spec.epochs)
    ]
    return {
        "bounds": _encode_integers(np.append(0, pack.length.cumsum(dtype=np.int64))),
        "slot": _encode_integers(pack.slot),
        "code": _encode_integers(pack.code),
        "training": _encode_integers(training_indices),
        "validation": _encode_integers(validation_indices),
        "visits": _encode_integers(
            np.concatenate([training_indices[:0], *epoch_orders])
        ),
        "factor_lengths": _encode_integers(np.array(spec.factor_lengths)),
        "values": _encode_doubles(pack.values),
        "label": _encode_doubles(pack.label),
        "start": _encode_doubles(start.take(slot_indices, axis=1)),
        "penalties": _encode_doubles(np.array(spec.penalties)),
        "slots": len(slot_indices),
        "longest": int(pack.length.max()),
        "rate": spec.rate,
        "margin": PROBABILITY_EPSILON,
        "squared": spec.loss == SQUARED,
    }


def _encode_doubles(values: np.ndarray) -> bytes:
    return values.astype("<f8", copy=False).tobytes()


def _encode_integers(values: np.ndarray) -> bytes:
    item_size = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{item_size}", copy=False).tobytes() + item_size.to_bytes(
        4, "little"
    )
