"""Round-based training: each shard runs AdaGrad from the same model, then the results are averaged.

See Zinkevich et al., "Parallelized Stochastic Gradient Descent" (2010), and Duchi et al.,
"Adaptive Subgradient Methods" (2011). The examples are packed once and are not reshuffled.
Each round sends a task the model rows that its examples reference and aggregates the deltas.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelfactor.functions import named_columns
from reelfactor.functions.features import vector
from reelfactor.functions.java import register_binary_udf
from reelfactor.functions.numbers import floor_div
from reelfactor.functions.randomness import derive_seed
from reelfactor.operators import adagrad, arrow_lists, bundles, compiled_adagrad, packs
from reelfactor.operators.model import INTERCEPT_POS, Model
from reelfactor.scratch import materialize_with_metrics
from reelfactor.tasks import run_concurrently, cores, deal_out, pickle_modules_by_value

pickle_modules_by_value(adagrad, arrow_lists, bundles, compiled_adagrad, packs)

# Feature values per training block and per pack. Both limit a Python worker's memory to a few
# hundred megabytes. A single shard cannot be split, so it may be somewhat larger.
BLOCK_ENTRIES = 10_000_000
PACK_ENTRIES = 4_000_000
MAX_SHARD_ENTRIES = 16_000_000

# Maximum shards that one task trains at once. More shards use more memory with no speedup.
MAX_SHARDS_PER_BLOCK = 40

# Minimum feature values to offset the compiled loop's startup cost. NumPy applies the same updates.
COMPILE_THRESHOLD_ENTRIES = 20_000

# Consecutive ids per shard, for runs that must be reproducible from the ids alone.
ID_RANGE = 1_000

# Replicating up to this many model rows is cheaper than determining which ones each task needs.
BLIND_COPIES = 200_000

# Model rows per partition when serving weights to the blocks.
PART_POSITIONS = 250_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sharding options.

    ``epochs`` is the number of passes over a shard per round, shuffled or in ascending id order.

    Early stopping: once ``patience`` consecutive rounds each reduce the loss by less than the
    fraction ``min_improvement``, the next round is the last. The validation loss is monitored if
    available, otherwise the training loss.

    The examples are split into ``shards`` shards or, if unset, into shards of about ``shard_size``
    examples. By default all shards have equal weight in the average, so more shards mean smaller
    updates for a rare feature such as a single user. ``holders_only`` instead averages each
    position over only the shards that contain it.
    """

    rounds: int = 50
    epochs: int = 5
    rate: float = 0.01
    penalty: float = 0.01
    shuffle: bool = True
    seed: int = 0
    min_improvement: float | None = None
    patience: int = 1
    holders_only: bool = False
    shard_size: int = 25_000
    shards: int | None = None

    def __post_init__(self) -> None:
        if min(self.rounds, self.epochs, self.penalty) < 0 or not self.rate > 0:
            raise ValueError(
                f"the rate must be positive and nothing may be negative: {self}"
            )
        if (
            min(
                self.patience,
                self.shard_size,
                1 if self.shards is None else self.shards,
            )
            < 1
        ):
            raise ValueError(
                f"patience, shard size and shards must be at least 1: {self}"
            )


class Losses(NamedTuple):
    """Mean training and validation losses. Each is None if its dataset is empty."""

    train: float | None
    validation: float | None

    @property
    def watched(self) -> float | None:
        """The loss monitored for early stopping."""
        return self.train if self.validation is None else self.validation


class RoundResult(NamedTuple):
    """A round's updated model, its training example count, and the losses before the update.

    ``tallied`` holds the updated weights, with the number of ``shards`` and training ``examples``
    that contain each position. Its intercept row has only those two counts.
    """

    model: Model
    tallied: DataFrame
    examples: int
    before: Losses


class FitResult(NamedTuple):
    """A fitted model and its loss ``history``: the initial losses, then those after each round."""

    model: Model
    history: list[Losses]


class SnapshotStore(Protocol):
    def resume(self, max_round: int) -> tuple[Model, list[Losses]] | None:
        """Return the latest model saved up to ``max_round``, if any, and the preceding losses."""

    def save(self, model: Model, prior_losses: list[Losses]) -> None:
        """Save the model for round ``len(prior_losses)``."""


class Shards:
    """Valid examples (example_id, label, pos, val), partitioned into shards.

    Rows matching the SQL predicate ``held_out`` are used only for validation, and examples with a
    position missing from the model are skipped. Shard assignment affects the result; the grouping
    of shards into *packs*, and of packs into per-task *blocks*, does not. For multiple passes, use
    this as a context manager to cache the packs.
    """

    def __init__(
        self,
        examples: DataFrame,
        shard: str,
        pack: str,
        blocks: int,
        entries: int,
        held_out: str,
        count: int | None = None,
    ):
        self.spark = examples.sparkSession
        self.count = count
        self._blocks = blocks
        self._compiled = entries >= COMPILE_THRESHOLD_ENTRIES
        self._fewest_parts = min(
            blocks, max(cores(self.spark), math.ceil(entries / PACK_ENTRIES))
        )
        assigned_df = examples.selectExpr(
            "example_id",
            "double(label) AS label",
            "CAST(pos AS array<bigint>) AS pos",
            "val",
            f"{held_out} AS held_out",
            f"bigint({shard}) AS shard",
            f"int({pack}) AS pack",
            f"int(pmod({pack}, {blocks})) AS block",
        )
        num_pack_tasks = max(
            min(cores(self.spark), count or blocks), math.ceil(entries / PACK_ENTRIES)
        )
        by_pack = assigned_df.repartitionById(num_pack_tasks, "pack").groupBy("pack")
        packed_df = by_pack.applyInArrow(packs.packed, packs.PACK_SCHEMA)
        self._packs = deal_out(packed_df, "block", blocks).sortWithinPartitions("block")
        self._cached_requests: dict[int, DataFrame] | None = None

    @classmethod
    def at_random(
        cls,
        examples: DataFrame,
        settings: TrainingSettings,
        held_out: str = "false",
        tasks: int | None = None,
        num_models: int = 1,
    ) -> Shards:
        """Shard by a hash of the example id, which avoids skew from highly active users.

        ``count`` depends only on the data and settings, so any cluster trains the same model.
        Very wide examples get smaller shards, and an explicit count too low for them is rejected.
        The higher ``num_models`` (models trained together), the fewer shards each task gets.
        """
        num_rows, entries = _size(examples)
        min_packs = max(1, math.ceil(entries / PACK_ENTRIES))
        count = settings.shards or max(
            min_packs, math.ceil(num_rows / settings.shard_size)
        )
        if entries > count * MAX_SHARD_ENTRIES:
            raise ValueError(f"{count} shards are too few for {entries} feature values")
        tasks = tasks or cores(examples.sparkSession)
        # Each additional model has its own weights but shares the examples.
        load_factor = (num_models + 2) / 3
        min_blocks = _min_block_count(
            load_factor * min(count, num_rows / ID_RANGE), load_factor * entries
        )
        blocks = min(count, tasks * math.ceil(min_blocks / tasks))
        shard_expr = f"pmod(xxhash64({settings.seed}L, example_id), {count})"
        # Combine small shards into one pack.
        pack_expr = f"pmod({shard_expr}, {blocks * math.ceil(max(min_packs, num_rows / ID_RANGE) / blocks)})"
        return cls(examples, shard_expr, pack_expr, blocks, entries, held_out, count)

    @classmethod
    def by_id_range(cls, examples: DataFrame, held_out: str = "false") -> Shards:
        """Assign each range of :data:`ID_RANGE` consecutive ids to its own shard."""
        num_rows, entries = _size(examples)
        # Shards this small benefit more from batching within a task than from additional tasks.
        parallelism = min(
            cores(examples.sparkSession), math.ceil(num_rows / (4 * ID_RANGE))
        )
        blocks = max(parallelism, _min_block_count(num_rows / ID_RANGE, entries))
        shard_expr = floor_div("example_id", ID_RANGE)
        packs_per_block = max(1, math.ceil(entries / (blocks * PACK_ENTRIES)))
        pack_expr = f"pmod(xxhash64({shard_expr}), {blocks * packs_per_block})"
        return cls(examples, shard_expr, pack_expr, blocks, entries, held_out)

    def __enter__(self) -> Shards:
        self._packs.persist()
        self._cached_requests = {}
        return self

    def __exit__(self, *_: object) -> None:
        for df in (*self._cached_requests.values(), self._packs):
            df.unpersist()
        self._cached_requests = None

    def train_apart(self, model: Model, settings: TrainingSettings) -> DataFrame:
        """Return each shard's trained weights (shard, pos, w, v) for its positions, before averaging."""
        spec = _build_pass([model], [settings.penalty], settings, number=1)
        k = model.k

        def train_block(block: pa.Table, weights: pa.Table) -> pa.Table:
            return adagrad.train_shard_models(
                block, bundles.weight_rows(weights, k), spec
            )

        return self._visit(model, train_block, adagrad.SHARD_MODEL_SCHEMA)

    def train_round(
        self, model: Model, settings: TrainingSettings, number: int = 1
    ) -> RoundResult:
        """Train every shard from ``model`` and take the unweighted mean of the non-empty ones.

        A shard leaves positions it does not contain unchanged, so the mean of the full models is
        the old value plus the sum of the deltas divided by the number of shards.
        """
        return self.train_together([model], [settings.penalty], settings, number)[0]

    def train_together(
        self,
        models: Sequence[Model],
        penalties: Sequence[float],
        settings: TrainingSettings,
        number: int = 1,
    ) -> list[RoundResult]:
        """:meth:`train_round` for models of the same positions and loss, all in one pass."""
        combined = _concat_models(models)
        spec = _build_pass(models, penalties, settings, number)
        merged_df, totals = materialize_with_metrics(
            _join_weight_updates(combined, self._moves(combined, spec)),
            **_round_aggregates(len(models)),
        )
        divisor = "greatest(shards, 1)" if settings.holders_only else totals["shards"]
        old_exprs = ["w", *(f"v[{index}]" for index in range(combined.k))]
        new_exprs = [
            f"{expr} + moves[{index}] / {divisor}"
            for index, expr in enumerate(old_exprs)
        ]

        def build_round_result(
            model_idx: int, model: Model, factor_offset: int
        ) -> RoundResult:
            if not totals["shards"]:
                unchanged_df = model.rows().selectExpr(
                    "pos", "0L AS shards", "0L AS examples", "w", "v"
                )
                return RoundResult(
                    model, unchanged_df, 0, _mean_losses(totals, model_idx)
                )
            factors_expr = vector(
                model.k, lambda index: new_exprs[factor_offset + index]
            )
            updated_df = merged_df.where(f"pos >= {INTERCEPT_POS}").selectExpr(
                "pos",
                "shards",
                "examples",
                f"{new_exprs[model_idx]} AS w",
                f"{factors_expr} AS v",
            )
            updated_model = replace(
                model,
                weights=updated_df.where("pos >= 0").drop("shards", "examples"),
                intercept=model.intercept
                + totals[f"move{model_idx}"] / totals["shards"],
            )
            return RoundResult(
                updated_model,
                updated_df,
                totals["examples"],
                _mean_losses(totals, model_idx),
            )

        factor_offsets = accumulate(spec.factor_lengths, initial=len(models))
        return list(map(build_round_result, range(len(models)), models, factor_offsets))

    def losses(self, model: Model) -> Losses:
        """Evaluate ``model`` without training it."""
        return self.losses_together([model])[0]

    def losses_together(self, models: Sequence[Model]) -> list[Losses]:
        """Evaluate models of the same positions and loss in one pass."""
        spec = _build_pass(
            models, [0.0] * len(models), TrainingSettings(epochs=0), number=0
        )
        deltas_df = self._moves(_concat_models(models), spec)
        totals = (
            deltas_df.agg(*named_columns(**_round_aggregates(len(models))))
            .first()
            .asDict()
        )
        return [_mean_losses(totals, model_idx) for model_idx in range(len(models))]

    def _moves(self, model: Model, spec: adagrad.TrainingPassSpec) -> DataFrame:
        k, parts = model.k, self._parts(model)
        schema = bundles.BUNDLE_SCHEMA if parts else bundles.DELTA_SCHEMA

        def encode_deltas(moves: bundles.Rows, block_id: int) -> pa.Table:
            return (
                bundles.bundle_by_partition(moves, block_id, parts)
                if parts
                else bundles.to_deltas_table(moves)
            )

        def train_block(block: pa.Table, weights: pa.Table) -> pa.Table:
            deltas = adagrad.compute_summed_deltas(
                block, bundles.weight_rows(weights, k), spec
            )
            return encode_deltas(deltas, block["block"][0].as_py())

        def build_udf_input(block: pa.Table, weights: pa.Table) -> pa.Table:
            return compiled_adagrad.build_work_table(
                block, bundles.weight_rows(weights, k), spec
            )

        def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for deltas, block_id in compiled_adagrad.sum_block_deltas(batches):
                yield from encode_deltas(deltas, block_id).to_batches()

        if self._compiled:
            udf_name = register_binary_udf(self.spark, compiled_adagrad.JAVA_CLASS)
            deltas_expr = f"if(work IS NULL, moves, {udf_name}(work)) AS moves"
            work_df = self._visit(
                model, build_udf_input, from_arrow_schema(compiled_adagrad.SCHEMA)
            )
            deltas_df = work_df.selectExpr(
                "* EXCEPT (work, moves)", deltas_expr
            ).mapInArrow(sum_deltas, schema)
        else:
            deltas_df = self._visit(model, train_block, schema)
        if not parts:
            return deltas_df
        deltas_df = deal_out(deltas_df, "part", parts)
        return deltas_df.groupBy("part").applyInArrow(
            bundles.summed, bundles.DELTA_SCHEMA
        )

    def _visit(
        self, model: Model, work: Callable, schema: StructType | str
    ) -> DataFrame:
        def apply_if_nonempty(block: pa.Table, weights: pa.Table) -> pa.Table:
            return work(block, weights) if len(block) else pa.table({})

        weights_df = deal_out(self._rows_for_blocks(model), "holder", self._blocks)
        cogrouped = self._packs.groupBy("block").cogroup(weights_df.groupBy("holder"))
        return cogrouped.applyInArrow(apply_if_nonempty, schema)

    def _parts(self, model: Model) -> int:
        """Return how many model partitions exchange bundles with the blocks, or 0 if replicated."""
        if model.positions * self._blocks <= BLIND_COPIES:
            return 0
        return max(self._fewest_parts, math.ceil(model.positions / PART_POSITIONS))

    def _rows_for_blocks(self, model: Model) -> DataFrame:
        """Replicate a small model to every block; otherwise bundle only the rows each block needs."""
        k, parts = model.k, self._parts(model)
        if not parts:
            block_ids_expr = f"explode(sequence(0, {self._blocks - 1})) AS holder"
            return model.weights.selectExpr("*", block_ids_expr)
        # Each block requests a position at most once, so even very common positions are not hot keys.
        weights_df = model.weights.selectExpr(
            "*", f"{bundles.partition_id_expr('pos', parts)} AS part"
        )
        requests_df = self._requests(parts)
        weights_df = deal_out(weights_df, "part", parts)
        cogrouped = requests_df.groupBy("part").cogroup(weights_df.groupBy("part"))
        return cogrouped.applyInArrow(
            lambda requests, weights: bundles.serve_weight_requests(
                requests, weights, k
            ),
            bundles.BUNDLE_SCHEMA,
        )

    def _requests(self, parts: int) -> DataFrame:
        """Return the positions each block requests from each partition (constant across rounds)."""
        by_block = self._packs.selectExpr("*", "block AS asking").groupBy("asking")
        requests_df = by_block.applyInArrow(
            lambda block: bundles.requests(block, parts), bundles.BUNDLE_SCHEMA
        )
        requests_df = deal_out(requests_df, "part", parts).sortWithinPartitions("part")
        if self._cached_requests is None:
            return requests_df
        if self._cached_requests.setdefault(parts, requests_df) is requests_df:
            requests_df.persist()
        return self._cached_requests[parts]


def iter_training_rounds(
    shards: Shards,
    model: Model,
    settings: TrainingSettings,
    snapshots: SnapshotStore | None = None,
) -> Iterator[FitResult]:
    """Yield the initial model and then the model after each round, with the loss history so far.

    A model's losses are computed during the round that starts from it, so only the final model
    needs a separate evaluation pass. With ``snapshots``, each round's model is saved while the next
    round runs, and an interrupted run resumes from the latest snapshot.
    """
    model, history = (snapshots and snapshots.resume(settings.rounds)) or (model, [])
    start_round = len(history)

    def run_round() -> tuple[Losses, Model | None]:
        if len(history) >= settings.rounds or should_stop_early(history, settings):
            return shards.losses(model), None
        result = shards.train_round(model, settings, len(history) + 1)
        return result.before, result.model

    def save_snapshot() -> None:
        if snapshots and len(history) > start_round:
            snapshots.save(model, history)

    while model is not None:
        (losses, next_model), _ = run_concurrently(
            shards.spark, run_round, save_snapshot
        )
        history = [*history, losses]
        yield FitResult(model, history)
        model = next_model


def fit(
    shards: Shards,
    model: Model,
    settings: TrainingSettings,
    snapshots: SnapshotStore | None = None,
) -> FitResult:
    """Run :func:`iter_training_rounds` to completion and return the final result."""
    return deque(
        iter_training_rounds(shards, model, settings, snapshots), maxlen=1
    ).pop()


def fit_models(
    shards: Shards,
    models: Sequence[Model],
    penalties: Sequence[float],
    settings: TrainingSettings,
) -> list[FitResult]:
    """Train each model with its own penalty until all converge or the round limit is reached."""
    histories: list[list[Losses]] = [[] for _ in models]
    for round_number in range(1, settings.rounds + 2):
        # If one more loss without improvement would stop training, evaluating first may save a round.
        if round_number > settings.rounds or all(
            _may_stop_early(history, settings) for history in histories
        ):
            extended = [
                [*history, losses]
                for history, losses in zip(histories, shards.losses_together(models))
            ]
            if round_number > settings.rounds or all(
                should_stop_early(history, settings) for history in extended
            ):
                histories = extended
                break
        results = shards.train_together(models, penalties, settings, round_number)
        histories = [
            [*history, result.before] for history, result in zip(histories, results)
        ]
        if all(should_stop_early(history, settings) for history in histories):
            break
        models = [result.model for result in results]
    return list(map(FitResult, models, histories))


def should_stop_early(history: list[Losses], settings: TrainingSettings) -> bool:
    """Return whether the loss has plateaued for ``patience`` rounds or the training set is empty."""
    if settings.min_improvement is None or not history:
        return False
    if history[-1].train is None:
        return True
    recent_losses = [losses.watched for losses in history[-settings.patience - 1 :]]
    max_loss_ratio = 1 - settings.min_improvement
    improved = (
        after <= max_loss_ratio * before for before, after in pairwise(recent_losses)
    )
    return len(recent_losses) > settings.patience and not any(improved)


def _may_stop_early(history: list[Losses], settings: TrainingSettings) -> bool:
    return should_stop_early(history + history[-1:], settings)


def _concat_models(models: Sequence[Model]) -> Model:
    """Concatenate models into one wider model: all linear weights first, then all factors."""
    first, *others = models
    if not others:
        return first
    # A join would multiply Spark's size estimates in every round, until planning took minutes.
    weight_dfs = (
        model.weights.selectExpr("*", f"{i} AS model") for i, model in enumerate(models)
    )
    weight_cols = [(i, "w") for i in range(len(models))]
    factor_cols = [
        (i, f"v[{j}]") for i, model in enumerate(models) for j in range(model.k)
    ]
    w, *v = (
        f"max(if(model = {i}, {column}, NULL))"
        for i, column in weight_cols + factor_cols
    )
    combined = reduce(DataFrame.unionByName, weight_dfs).groupBy("pos")
    combined = combined.agg(*named_columns(w=w, v=f"array({', '.join(v)})"))
    combined, metrics = materialize_with_metrics(combined, positions="count(*)")
    if any(
        (model.positions, model.loss) != (metrics["positions"], first.loss)
        for model in models
    ):
        raise ValueError("models that train together need the same positions and loss")
    return replace(first, weights=combined, k=len(v))


def _join_weight_updates(model: Model, moves: DataFrame) -> DataFrame:
    """Combine each model row with its deltas and counts, summed across blocks in one shuffle."""
    by_position = model.weights.unionByName(moves, allowMissingColumns=True).groupBy(
        "pos"
    )
    return by_position.agg(
        *named_columns(
            w="max(w)",
            v=vector(model.k, lambda index: f"max(v[{index}])"),
            moves=vector(
                model.k + 1, lambda index: f"coalesce(sum(moves[{index}]), 0D)"
            ),
            **{name: f"coalesce(sum({name}), 0)" for name in ("shards", "examples")},
        )
    )


def _build_pass(
    models: Sequence[Model],
    penalties: Sequence[float],
    settings: TrainingSettings,
    number: int,
) -> adagrad.TrainingPassSpec:
    seed = derive_seed("epochs", settings.seed, number) if settings.shuffle else None
    model_params = (
        (model.intercept, model.k, penalty)
        for model, penalty in zip(models, penalties, strict=True)
    )
    return adagrad.TrainingPassSpec(
        *zip(*model_params), models[0].loss, settings.epochs, settings.rate, seed
    )


def _round_aggregates(num_models: int) -> dict[str, str]:
    """Build SQL aggregates over the deltas for a round's totals. Every shard has the intercept."""
    metric_sources = {
        "shards": (INTERCEPT_POS, "shards"),
        "examples": (adagrad.TRAINING, "examples"),
        "held_out": (adagrad.VALIDATION, "examples"),
    }
    per_model = {
        "move": INTERCEPT_POS,
        "train_loss": adagrad.TRAINING,
        "val_loss": adagrad.VALIDATION,
    }
    for i in range(num_models):
        metric_sources |= {
            f"{name}{i}": (pos, f"moves[{i}]") for name, pos in per_model.items()
        }
    sum_template = "coalesce(sum(if(pos = {}, {}, NULL)), 0)"
    return {
        name: sum_template.format(*source) for name, source in metric_sources.items()
    }


def _min_block_count(shards: float, entries: float) -> int:
    return max(
        1, math.ceil(shards / MAX_SHARDS_PER_BLOCK), math.ceil(entries / BLOCK_ENTRIES)
    )


def _size(examples: DataFrame) -> tuple[int, int]:
    """Count the examples and their feature values, including one intercept per example."""
    return tuple(
        examples.selectExpr("count(*)", "coalesce(sum(size(pos) + 1), 0)").first()
    )


def _mean_losses(totals: dict, model: int) -> Losses:
    return Losses(
        (
            totals[f"train_loss{model}"] / totals["examples"]
            if totals["examples"]
            else None
        ),
        totals[f"val_loss{model}"] / totals["held_out"] if totals["held_out"] else None,
    )
