"""Join a large, skewed fact table to lookup tables of known size."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelfactor.functions import named_columns
from reelfactor.scratch import materialize_with_metrics
from reelfactor.tasks import parallelism

BROADCAST_SETTING = "spark.reelfactor.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Target number of rows that each shuffle join task sorts and passes to downstream aggregations.
ROWS_PER_TASK = 1_000_000
# Maximum lookup bytes per task for using a shuffle hash join instead of sorting.
HASHED_BYTES_PER_TASK = 16 * 2**20

SAMPLE_SHARE = 0.01
# Hash partitioning is uneven unless each task gets several salt buckets.
_SALTS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class Lookup:
    """A materialized table with few rows per join key, and its measured size in rows and bytes.

    Catalyst's size estimates for joins and aggregates are far too high to trigger a broadcast, and
    adaptive query execution only sees the actual size after it starts shuffling the large side.
    Measuring up front avoids that shuffle.

    If the table exceeds the broadcast limit, the rows referenced by the facts are broadcast if they
    fit. Otherwise both sides are shuffled, and hot keys detected by sampling are salted.
    A *split* join broadcasts the rows for the hottest keys and shuffles only the remaining facts.
    """

    table: DataFrame
    key: str
    rows: int
    size: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> Lookup:
        size_expr = f"coalesce(sum({_row_size_expr(table.schema)}), 0)"
        table, metrics = materialize_with_metrics(
            table, rows="count(*)", size=size_expr
        )
        return cls(table, key, **metrics)

    @classmethod
    def counted(cls, table: DataFrame, key: str, rows: int, values: int = 1) -> Lookup:
        """Wrap a materialized table, sizing it as ``rows`` rows of ``values`` numbers each."""
        return cls(table, key, rows, rows * (_ROW_OVERHEAD_BYTES + 8 * values))

    @property
    def is_small(self) -> bool:
        return self.size <= self._broadcast_limit()

    def select(self, key: str, *columns: str) -> Lookup:
        """Project ``columns`` with ``key`` as the join key, reusing the size as an upper bound."""
        return replace(self, table=self.table.selectExpr(key, *columns), key=key)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Return a skew-tolerant ``facts.join(table)``. Supports inner and all left join types."""
        return join_all(facts, [self], how)

    def split(self, facts: DataFrame, how: str = "inner") -> Split:
        """Split an 'inner' or 'left' join into a broadcast join and a shuffle join.

        Intended for ``facts`` that are cheap to scan twice.
        """
        if self.is_small:
            return Split(self)
        sample = _KeySample.of(facts, [self.key])
        if pruned_lookup := self._in_demand(facts, sample):
            return Split(pruned_lookup)
        return self._split(facts, sample, how)

    def _large_join(
        self,
        facts: DataFrame,
        keys: DataFrame,
        sample: _KeySample,
        how: str,
        split: bool,
    ) -> DataFrame:
        """Join a large table. ``keys`` has every join key in ``facts`` and is cheaper to scan."""
        if pruned_lookup := self._in_demand(keys, sample):
            return pruned_lookup.join(facts, how)
        if split:
            return self._split(facts, sample, how).completed(facts, how)
        return self._salted_join(facts, sample, how)

    def _in_demand(self, keys: DataFrame, sample: _KeySample) -> Lookup | None:
        """Return the lookup pruned to ``keys``, or None if it would be too large to broadcast."""
        if sample.rows <= self._room() * SAMPLE_SHARE:
            distinct_keys = Lookup.of(keys.select(self.key).distinct(), self.key)
            if distinct_keys.is_small:
                pruned_lookup = Lookup.of(
                    distinct_keys.join(self.table, "left_semi"), self.key
                )
                if pruned_lookup.is_small:
                    return pruned_lookup
        return None

    def _split(self, facts: DataFrame, sample: _KeySample, how: str) -> Split:
        # With a broadcast capacity of N rows, fewer than N keys can each exceed 1/N of the facts.
        hot_threshold = max(1, sample.rows // max(self._room(), 1))
        key_counts = sample.keys.groupBy(self.key).agg(
            *named_columns(_facts="count(*)")
        )
        hot_keys = F.broadcast(key_counts.filter(f"_facts > {hot_threshold}"))
        hot_lookup = Lookup.of(
            self.table.join(hot_keys, self.key, "left_semi"), self.key
        )
        if not (hot_lookup.rows and hot_lookup.is_small):
            # Catalyst eliminates joins to a provably empty table, along with the second scan.
            hot_lookup = Lookup.counted(self.table.filter("false"), self.key, rows=0)
        remaining_facts, remaining_keys = (
            hot_lookup.join(df, "left_anti") for df in (facts, sample.keys)
        )
        shuffle_joined = self._salted_join(
            remaining_facts, sample._replace(keys=remaining_keys), how, prefer_hash=True
        )
        return Split(hot_lookup, shuffle_joined, self._tasks(sample))

    def _salted_join(
        self, facts: DataFrame, sample: _KeySample, how: str, prefer_hash: bool = False
    ) -> DataFrame:
        """Perform a shuffle join, salting hot keys into buckets much smaller than a partition.

        Uses more partitions than the session default if they would otherwise be too large. With
        ``prefer_hash``, a shuffle hash join avoids sorting the facts, provided each partition of
        the lookup table is small enough.
        """
        default_partitions = parallelism(facts.sparkSession)
        num_partitions = self._tasks(sample)
        num_buckets = _SALTS_PER_TASK * num_partitions
        key_hash_expr = f"xxhash64(try_cast({self.key} AS {dict(facts.dtypes)[self.key]})) AS _hashed_key"
        # Safe to broadcast: fewer than num_buckets keys can each exceed 1/num_buckets of the sample.
        hot_keys = F.broadcast(
            sample.keys.selectExpr(key_hash_expr)
            .groupBy("_hashed_key")
            .agg(
                *named_columns(
                    _salts=f"ceil(count(*) * {num_buckets} / {max(sample.rows, 1)})"
                )
            )
            .filter("_salts > 1")
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_salt_counts = df.selectExpr("*", key_hash_expr).join(
                hot_keys, "_hashed_key", "left"
            )
            return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
                "_hashed_key", "_salts"
            )

        salted_facts = add_salt(
            facts, f"pmod({_row_hash_expr(facts)}, coalesce(_salts, 1))"
        )
        replicated_table = add_salt(
            self.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        # A hash table cannot spill, so its partitions must not be coalesced into larger ones.
        use_hash_join = (
            prefer_hash and self.size <= num_partitions * HASHED_BYTES_PER_TASK
        )
        if num_partitions > default_partitions or use_hash_join:
            salted_facts = salted_facts.repartition(num_partitions, self.key, "_salt")
            replicated_table = replicated_table.repartition(
                num_partitions, self.key, "_salt"
            )
        if use_hash_join:
            replicated_table = replicated_table.hint("shuffle_hash")
        return salted_facts.join(replicated_table, [self.key, "_salt"], how).drop(
            "_salt"
        )

    def _tasks(self, sample: _KeySample) -> int:
        estimated_rows = sample.rows / SAMPLE_SHARE + self.rows
        return max(
            parallelism(self.table.sparkSession),
            math.ceil(estimated_rows / ROWS_PER_TASK),
        )

    def _room(self) -> int:
        """Return the maximum number of rows to broadcast from a large table."""
        # The selected rows may be larger than average, so use only a quarter of the limit.
        return self._broadcast_limit() * self.rows // (4 * self.size + 1)

    def _broadcast_limit(self) -> int:
        conf = self.table.sparkSession.conf
        return int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Split(NamedTuple):
    """A split join: hot-key lookup rows to broadcast (``popular``) and joined facts (``rare``).

    ``rare`` covers the facts with no match in ``popular``, and ``tasks`` is the partition count
    needed to shuffle all facts. Both are None if ``popular`` has every row the facts reference.
    """

    popular: Lookup
    rare: DataFrame | None = None
    tasks: int | None = None

    def completed(self, facts: DataFrame, how: str) -> DataFrame:
        """Return the complete join result. Facts with hot keys are not shuffled."""
        if self.rare is None:
            return self.popular.join(facts, how)
        return self.popular.join(facts).unionByName(self.rare)


class _KeySample(NamedTuple):
    keys: DataFrame
    rows: int

    @classmethod
    def of(cls, facts: DataFrame, columns: Sequence[str]) -> _KeySample:
        # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
        keys = facts.select(*columns).sample(fraction=SAMPLE_SHARE, seed=0)
        keys, metrics = materialize_with_metrics(keys, rows="count(*)")
        return cls(keys, metrics["rows"])


def join_all(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "inner",
    *,
    split: bool = False,
) -> DataFrame:
    """Join several lookups whose join keys are all columns of ``facts``, sharing one key sample.

    With ``split``, the first large table is joined using the :meth:`Lookup.split` strategy.
    """
    large_lookup_keys = [lookup.key for lookup in lookups if not lookup.is_small]
    if large_lookup_keys:
        sample = _KeySample.of(facts, large_lookup_keys)
    joined = facts
    for lookup in lookups:
        if lookup.is_small:
            joined = joined.join(F.broadcast(lookup.table), lookup.key, how)
        else:
            joined = lookup._large_join(joined, facts, sample, how, split)
            split = False
    return joined


def filter_new_rows(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose unique integer ``key`` is not in ``history``.

    The much larger history is never shuffled, and files outside the batch's key range are skipped.
    """
    batch, metrics = materialize_with_metrics(
        batch, rows="count(*)", low=f"min({key})", high=f"max({key})"
    )
    history_in_range = history.select(key).filter(
        F.col(key).between(metrics["low"], metrics["high"])
    )
    existing_keys = Lookup.counted(batch.select(key), key, metrics["rows"]).join(
        history_in_range, "left_semi"
    )
    return batch.join(existing_keys, key, "left_anti")


def _row_hash_expr(df: DataFrame) -> str:
    """Return SQL that hashes all hashable columns, plus the partition ID to spread duplicate rows.

    Unlike a random salt, it is deterministic across task retries, regardless of row order.
    """
    hashable_columns = (
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    )
    return f"xxhash64(spark_partition_id(), {', '.join(f'`{name}`' for name in hashable_columns)})"


def _row_size_expr(schema: StructType) -> str:
    """Return SQL for a close upper bound on a row's size in Spark's binary format."""
    terms = (_variable_size_expr(f"`{field.name}`", field.dataType) for field in schema)
    return " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L", *filter(None, terms)]
    )


def _variable_size_expr(value_expr: str, kind: DataType) -> str | None:
    """Return SQL for a value's size beyond its eight-byte slot, or None for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value_expr}) + 8L, 0)"
    if isinstance(kind, StructType):
        terms = (
            _variable_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in kind
        )
        return " + ".join([f"{8 + 8 * len(kind)}L", *filter(None, terms)])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _variable_size_expr(f"map_entries({value_expr})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        size_expr = f"array_size({value_expr}) * 9L + 16"
        if element_size_expr := _variable_size_expr("item", kind.elementType):
            size_expr = f"aggregate({value_expr}, {size_expr}, (total, item) -> total + {element_size_expr})"
        return f"coalesce({size_expr}, 0)"
    return None
