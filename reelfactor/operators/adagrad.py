"""Per-example AdaGrad training for the shards of a single task.

Each step depends on the previous step's updates, so training cannot be expressed in SQL. Shards
are independent, however, so a task vectorizes across them: one NumPy step processes the next
example of every shard, for every model being trained. Rounds with more than a few examples use
the faster :mod:`compiled_adagrad` instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelfactor.functions.losses import PROBABILITY_EPSILON, SQUARED
from reelfactor.operators.arrow_lists import from_matrix, index_in
from reelfactor.operators.bundles import Rows
from reelfactor.operators.model import INTERCEPT_POS
from reelfactor.operators.packs import ExamplePack, deserialize_packs

SHARD_MODEL_SCHEMA = "shard bigint, pos bigint, w double, v array<double>"

# Sentinel positions in the deltas that hold the summed training and validation losses.
TRAINING = INTERCEPT_POS - 1
VALIDATION = INTERCEPT_POS - 2

# Finite labels and values are never clipped; these thresholds only select the numerical method.
# Above the first, one term can dominate a sum and cause catastrophic cancellation. Above the
# second, a squared gradient can overflow a double, so the task uses extended precision.
_CANCELLATION_THRESHOLD = 1e4
_OVERFLOW_THRESHOLD = 1e30

# Number of examples and slots per chunk, small enough to fit in the CPU cache.
_RUN_EXAMPLES = 1024
_RUN_SLOTS = 4096

# CPU cache line size in bytes. Arithmetic is faster on cache-aligned arrays.
_CACHE_LINE = 64

# One example per shard: each entry's slot, value and example index, then each example's start
# offset and label, and finally whether any term may be large enough to cause cancellation.
_Step = tuple[np.ndarray | bool, ...]


class TrainingPassSpec(NamedTuple):
    """Settings for a training pass. Without ``shuffle_seed``, examples run in ascending ID order.

    The first three fields have one element per model. Each parameter row holds every model's linear
    weight (w), followed by every model's factors.
    """

    intercepts: Sequence[float]
    factor_lengths: Sequence[int]
    penalties: Sequence[float]
    loss: str
    epochs: int
    rate: float
    shuffle_seed: int | None

    @property
    def owners(self) -> np.ndarray:
        """The model index of each parameter column."""
        model_indices = np.arange(len(self.factor_lengths))
        return np.append(model_indices, model_indices.repeat(self.factor_lengths))

    def order(self, epoch: int, shard: int, examples: np.ndarray) -> np.ndarray:
        """Return a shard's ``examples`` (given in ascending ID order) in this epoch's training order."""
        if self.shuffle_seed is None:
            return examples
        return np.random.default_rng(
            [self.shuffle_seed, epoch, shard % 2**64]
        ).permutation(examples)


def train_shard_models(
    packs: pa.Table, weights: Rows, spec: TrainingPassSpec
) -> pa.Table:
    """Train a single model on each shard and return the parameters for the positions it uses."""
    block = _Block(deserialize_packs(packs), weights, spec)
    is_used = block.slot_uses > 0
    trained = block.train()[is_used]
    shard = block.slot_shard[is_used]
    pos = block.positions[block.slot_row[is_used]]
    has_factors = np.repeat(
        (pos != INTERCEPT_POS)[:, None], spec.factor_lengths, axis=1
    )
    factors = from_matrix(trained[:, 1:], has_factors)
    return pa.table({"shard": shard, "pos": pos, "w": trained[:, 0], "v": factors})


def compute_summed_deltas(
    packs: pa.Table, weights: Rows, spec: TrainingPassSpec
) -> Rows:
    """Return each position's weight and factor deltas, summed over the task's shards.

    The last two columns count the shards and examples that use the position. The sentinel positions
    :data:`TRAINING` and :data:`VALIDATION` hold the example count of each set, with each input
    model's summed loss in place of w.
    """
    block = _Block(deserialize_packs(packs), weights, spec)
    used_slots = np.flatnonzero(block.slot_uses)
    row_idx = block.slot_row[used_slots]
    output_mask = block.positions == INTERCEPT_POS
    output_mask[row_idx] = True
    output_idx = output_mask.cumsum()[row_idx] - 1
    num_rows = output_mask.sum() + 2
    columns = np.zeros((len(block.start) + 2, num_rows))
    columns[-2] = np.bincount(output_idx, minlength=num_rows)
    columns[-1] = np.bincount(output_idx, block.slot_uses[used_slots], num_rows)
    for totals, mask in zip(columns.T[-2:], (block.trains, block.validates)):
        totals[: len(spec.intercepts)], totals[-1] = block.losses(mask), mask.sum()
    for column, trained, initial in zip(columns, block.train().T, block.start):
        column[:-2] = np.bincount(
            output_idx, trained[used_slots] - initial[row_idx], num_rows - 2
        )
    return Rows(
        np.append(block.positions[output_mask], [TRAINING, VALIDATION]), columns
    )


def initial_parameter_rows(weights: Rows, spec: TrainingPassSpec) -> Rows:
    """Prepend the intercept row to ``weights``."""
    params = np.insert(weights.columns, 0, 0.0, axis=1)
    params[: len(spec.intercepts), 0] = spec.intercepts
    return Rows(np.append(INTERCEPT_POS, weights.pos), params)


def may_overflow(values: np.ndarray, labels: np.ndarray, largest_weight: float) -> bool:
    """Return whether training on these inputs requires extended precision."""
    largest_input = max(np.abs(values).max(initial=1), np.abs(labels).max(initial=1))
    return largest_input > _OVERFLOW_THRESHOLD / largest_weight


def roles(pack: ExamplePack, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and validation masks, excluding examples with any slot not ``known``."""
    starts = _offsets(pack.length.astype(np.int64))[:-1]
    scorable = known.all() or np.logical_and.reduceat(known[pack.slot], starts)
    return scorable & ~pack.held_out, scorable & pack.held_out


class _Block:
    """A task's concatenated packs, together with the input model.

    ``start`` holds the initial parameter columns for ``positions``. ``state`` interleaves each
    slot's parameter row with its accumulated squared gradients for cache locality, since every
    step reads both. Each element of ``entries`` is a bit-packed integer, with the parameter row's
    index in the high bits and the value's dictionary code in the low ``code_bits``.
    """

    def __init__(self, packs: list[ExamplePack], weights: Rows, spec: TrainingPassSpec):
        self.spec = spec
        self.positions, self.start = initial_parameter_rows(weights, spec)

        fields = ExamplePack(*zip(*packs))
        shards = np.concatenate(fields.shards)
        self.shard = shards.repeat(np.concatenate(fields.sizes))
        self.slot_shard = shards.repeat(np.concatenate(fields.slots))
        self.slot_row = index_in(np.concatenate(fields.slot_pos), self.positions)
        self.label = np.concatenate(fields.label)
        self.bounds = _offsets(np.concatenate(fields.length, dtype=np.int64))
        self.values = np.unique(np.concatenate(fields.values))
        self.code_bits = len(self.values).bit_length()
        self.entries = self._joined_entries(packs)
        self.largest_weight = np.abs(self.start).max(initial=1)
        if may_overflow(self.values, self.label, self.largest_weight):
            self.values = self.values.astype(np.longdouble)

        known_masks = np.split(
            self.slot_row >= 0, np.cumsum(list(map(len, fields.slot_pos)))
        )
        train_masks, validation_masks = zip(*map(roles, packs, known_masks))
        self.trains = np.concatenate(train_masks)
        self.validates = np.concatenate(validation_masks)
        self.slot_uses = np.concatenate(
            list(map(_count_slot_usage, packs, train_masks))
        )
        self.state = np.ones(
            (2 * len(self.slot_row), len(self.start)), self.values.dtype
        )
        for offset in range(0, len(self.slot_row), _RUN_SLOTS):
            chunk = slice(offset, offset + _RUN_SLOTS)
            self.state[::2][chunk] = self.start.take(self.slot_row[chunk], axis=1).T

    def losses(self, marked: np.ndarray) -> np.ndarray:
        """Sum each model's loss over the ``marked`` examples, using their shards' parameters."""
        indices = np.flatnonzero(marked)
        total = np.zeros(len(self.spec.intercepts))
        coefficients = _term_coefficients(self.spec)
        for offset in range(0, len(indices), _RUN_EXAMPLES):
            chunk = indices[offset : offset + _RUN_EXAMPLES]
            ((slots, x, example_idx, starts, y, may_cancel),) = self._steps(
                chunk, np.array([len(chunk)])
            )
            terms = self.state.take(slots, axis=0)
            terms *= x
            score = _compute_scores(
                terms, example_idx, starts, may_cancel, coefficients, partners=x
            )
            with np.errstate(over="ignore"):
                total += _compute_losses(score, y, self.spec.loss).sum(axis=0)
        return total

    def train(self) -> np.ndarray:
        """Run all epochs and return each slot's trained parameter row."""
        steps = chain.from_iterable(starmap(self._steps, self._schedule()))
        shard_starts = np.append(
            0, np.flatnonzero(self.shard[1:] != self.shard[:-1]) + 1
        )
        max_entries = np.maximum.reduceat(np.diff(self.bounds), shard_starts).sum()
        with np.errstate(over="ignore"):
            _apply_adagrad_steps(self.state, steps, max_entries, self.spec)
        return self.state[::2].astype(np.float64, copy=False)

    def _joined_entries(self, packs: list[ExamplePack]) -> np.ndarray:
        dtype = np.min_scalar_type(2 * len(self.slot_row) << self.code_bits)
        entries = np.empty(self.bounds[-1], dtype)
        slot_offset = 0
        for pack, pack_entries in zip(
            packs, np.split(entries, np.cumsum([len(p.slot) for p in packs]))
        ):
            pack_entries[:] = (
                self.values.searchsorted(pack.values).astype(dtype).take(pack.code)
            )
            pack_entries |= (pack.slot.astype(dtype) + slot_offset) << (
                self.code_bits + 1
            )
            slot_offset += len(pack.slot_pos)
        return entries

    def _may_swallow(self, values: np.ndarray) -> bool:
        return (
            np.abs(values).max(initial=0)
            > _CANCELLATION_THRESHOLD / self.largest_weight
        )

    def _schedule(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of consecutive steps as (example indices, example count per step)."""
        train_idx = np.flatnonzero(self.trains)
        if not len(train_idx):
            return
        train_idx = train_idx[np.argsort(self.shard[train_idx], kind="stable")]
        shards, sizes = np.unique(self.shard[train_idx], return_counts=True)
        shard_starts = _offsets(sizes)[:-1]
        step_idx = np.arange(len(train_idx)) - shard_starts.repeat(sizes)
        step_order = np.argsort(step_idx, kind="stable")
        step_sizes = np.bincount(step_idx)
        split_points = np.arange(
            0, len(step_sizes), max(1, _RUN_EXAMPLES // len(shards))
        )[1:]
        for epoch in range(self.spec.epochs):
            shard_groups = zip(shards.tolist(), np.split(train_idx, shard_starts[1:]))
            epoch_order = np.concatenate(
                [self.spec.order(epoch, *group) for group in shard_groups]
            )[step_order]
            yield from zip(
                np.split(epoch_order, _offsets(step_sizes)[split_points]),
                np.split(step_sizes, split_points),
            )

    def _steps(self, visits: np.ndarray, step_sizes: np.ndarray) -> Iterator[_Step]:
        """Gather a chunk's entries in processing order so that each step is a contiguous slice."""
        width = len(self.start)
        num_models = len(self.spec.intercepts)
        first_entry = self.bounds.take(visits)
        labels = self.label.take(visits)[:, None]
        lengths = self.bounds.take(visits + 1) - first_entry
        entry_offsets = _offsets(lengths)
        example_offsets = _offsets(step_sizes)
        example_idx = np.arange(len(visits)).repeat(lengths)
        entries = self.entries.take(
            (first_entry - entry_offsets[:-1]).take(example_idx)
            + np.arange(len(example_idx))
        )
        slots = (entries >> self.code_bits).astype(np.intp)
        values = self.values.take((entries & (2**self.code_bits - 1)).astype(np.intp))
        may_cancel = self._may_swallow(values)
        values = values.repeat(width).reshape(-1, width)
        values[entry_offsets[:-1], num_models:] = (
            0.0  # The intercept has no interaction terms.
        )
        starts = entry_offsets[:-1] - entry_offsets[example_offsets[:-1]].repeat(
            step_sizes
        )
        example_idx -= example_offsets[:-1].repeat(
            np.diff(entry_offsets[example_offsets])
        )
        for example_span, entry_span in zip(
            _slices(example_offsets), _slices(entry_offsets[example_offsets])
        ):
            yield slots[entry_span], values[entry_span], example_idx[
                entry_span
            ], starts[example_span], labels[example_span], may_cancel


def _count_slot_usage(pack: ExamplePack, trains: np.ndarray) -> np.ndarray:
    return np.bincount(
        pack.slot[trains.repeat(pack.length)], minlength=len(pack.slot_pos)
    )


def _apply_adagrad_steps(
    state: np.ndarray, steps: Iterator[_Step], max_entries: int, spec: TrainingPassSpec
) -> None:
    """Update a block's ``state`` in place with AdaGrad steps of up to ``max_entries`` entries."""
    squared_gradients = state[1:]
    learning_rate = np.array(spec.rate)
    model_idx = spec.owners
    coefficients = _term_coefficients(spec)
    # Writing whole rows as opaque records is faster than indexing the matrix.
    row_dtype = np.dtype((np.void, state.itemsize * len(model_idx)))
    stored_params = state.view(row_dtype).ravel()
    stored_accum = stored_params[1:]
    buffers = [
        _allocate_aligned(max_entries, len(model_idx), state.dtype) for _ in range(5)
    ]
    # Tile the penalties up front: broadcasting rows this short costs more than the multiplication.
    buffers[-1][:] = np.take(spec.penalties, model_idx)

    @lru_cache(maxsize=256)
    def get_buffer_views(num_entries: int) -> list[np.ndarray]:
        views = [buffer[:num_entries] for buffer in buffers]
        if len(set(spec.penalties)) == 1:
            views[-1] = np.array(float(spec.penalties[0]))
        return [*views, *(buffer.view(row_dtype).ravel() for buffer in views[:2])]

    for slots, x, example_idx, starts, y, may_cancel in steps:
        params, accum, gradient, scratch, penalty, new_params, new_accum = (
            get_buffer_views(len(slots))
        )
        # All indices are in range; "clip" avoids the extra output copy made by the default mode.
        state.take(slots, 0, params, "clip")
        score = _compute_scores(
            np.multiply(params, x, scratch),
            example_idx,
            starts,
            may_cancel,
            coefficients,
            gradient,
        )

        loss_gradient = (
            2.0 * (score - y)
            if spec.loss == SQUARED
            else y / (-1.0 - np.exp(y * score))
        )
        gradient *= loss_gradient.take(model_idx, 1).take(
            example_idx, 0, scratch, "clip"
        )
        gradient *= x
        gradient += np.multiply(penalty, params, scratch)

        squared_gradients.take(slots, 0, accum, "clip")
        accum += np.square(gradient, scratch)
        stored_accum.put(slots, new_accum)
        gradient /= np.sqrt(accum, accum)
        gradient *= learning_rate
        params -= gradient
        stored_params.put(slots, new_params)


def _allocate_aligned(rows: int, columns: int, kind: np.dtype) -> np.ndarray:
    buffer = np.empty(rows * columns * kind.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray((rows, columns), kind, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _compute_scores(
    terms: np.ndarray,
    example_idx: np.ndarray,
    start: np.ndarray,
    huge: bool,
    coefficients: np.ndarray,
    partners: np.ndarray,
) -> np.ndarray:
    """Score each example with each model, overwriting ``terms`` and ``partners``.

    ``partners`` receives each term's multiplier: 1 for a linear term, or the sum of the other
    features' terms for a factor.
    """
    _sum_other_terms(terms, example_idx, start, huge, partners)
    for model_idx in range(coefficients.shape[1]):
        partners[:, model_idx] = 1.0
    terms *= partners
    return np.add.reduceat(terms.dot(coefficients), start)


def _term_coefficients(spec: TrainingPassSpec) -> np.ndarray:
    """Return each column's coefficient per model. Factors are halved as pairs are counted twice."""
    num_models = len(spec.intercepts)
    coefficients = np.eye(num_models)[spec.owners]
    coefficients[num_models:] /= 2
    return coefficients


def _compute_losses(score: np.ndarray, label: np.ndarray, loss: str) -> np.ndarray:
    if loss == SQUARED:
        return ((score - label) ** 2).astype(np.float64)
    probability = np.exp(-np.logaddexp(0, -score)).astype(np.float64)
    probability = probability.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    return -np.log(np.where(label > 0, probability, 1 - probability))


def _sum_other_terms(
    terms: np.ndarray,
    example_idx: np.ndarray,
    start: np.ndarray,
    huge: bool,
    out: np.ndarray,
) -> np.ndarray:
    """For each term, return the sum of the other terms in the same example.

    Subtracting a very large term from the total would lose the small ones to catastrophic
    cancellation, so the largest terms are summed separately when ``huge`` is set.
    """
    if huge:
        magnitudes = np.abs(terms)
        largest_terms = np.where(
            magnitudes == np.maximum.reduceat(magnitudes, start)[example_idx], terms, 0
        )
        remainder_sums = _sum_other_terms(
            terms - largest_terms, example_idx, start, False, magnitudes
        )
        return np.add(
            _sum_other_terms(largest_terms, example_idx, start, False, out),
            remainder_sums,
            out,
        )
    return np.subtract(
        np.add.reduceat(terms, start).take(example_idx, 0, out, "clip"), terms, out
    )


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum())


def _slices(offsets: np.ndarray) -> Iterator[slice]:
    bounds = offsets.tolist()
    return map(slice, bounds, bounds[1:])
