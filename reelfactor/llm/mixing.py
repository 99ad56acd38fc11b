"""Interleave sources so that every prefix of the mix has the target proportions.

Each source's documents are shuffled, concatenated and split into fixed-length blocks. The mix has
one slot per block. As in proportionate-fair scheduling (Baruah et al., 1996), block ``j`` of a
source of weight ``w`` is released at slot ``floor(j / w)`` and is due by ``ceil((j + 1) / w)``, and
every slot goes to the released block with the earliest deadline. After any number of slots, each
source therefore deviates from its target share by less than one block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.functions import named_columns
from reelfactor.llm.columns import restore_columns, stash_columns
from reelfactor.llm.pfair import deadline, pfair_slots
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import create_local_dataframe, materialize
from reelfactor.tasks import parallelism

# Integer weight per source. All unlisted sources share the weight under the None key.
Weights = Mapping[str | None, int]

BLOCK_CHARS = 8192

_SOURCE = "coalesce(string(source), '')"
_CHARS = "greatest(bigint(length(text)), 1)"
_RANGES_PER_TASK = 4


def compute_balanced_weights(
    docs: DataFrame, fraction: float = 0.8, block_chars: int = BLOCK_CHARS
) -> dict[str | None, int]:
    """Compute the most uniform weights that use ``fraction`` of the corpus without repetition.

    Small sources are used in full, and large ones are capped at the same size (Chung et al., 2023).
    Each weight is the exact number of blocks its source contributes. Only the distinct source
    sizes and one weight per source are collected to the driver.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    num_blocks_expr = f"(sum({_CHARS}) + {block_chars - 1}) div {block_chars}"
    sources_df = materialize(
        docs.groupBy(*named_columns(name=_SOURCE)).agg(
            *named_columns(blocks=num_blocks_expr)
        )
    )
    size_counts = sorted(map(tuple, sources_df.groupBy("blocks").count().collect()))
    block_budget = math.ceil(
        fraction * sum(size * count for size, count in size_counts)
    )
    cap = 0
    remaining_sources = sum(count for _, count in size_counts)
    for size, count in size_counts:
        cap = -(-block_budget // remaining_sources)
        if cap <= size:
            break
        block_budget = block_budget - size * count
        remaining_sources = remaining_sources - count
    return dict(sources_df.selectExpr("name", f"least(blocks, {cap})").collect())


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    block_chars: int = BLOCK_CHARS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mix, given integer ``weights`` per ``source``.

    Adds the source's ``target_share``, the text's ``size``, the ``epoch``, the source ``block``
    and ``offset`` where the text starts, and that block's ``release``, ``deadline`` and ``slot``.
    Slot and offset define the mix order. The mix ends once any source has been read ``epochs``
    times, and ``selected`` flags the rows before that cutoff. Every document has a row for
    epoch 0, plus one for each later epoch in which it is selected.

    A null source is treated as "". Sources without a weight get no slots, and weights without
    documents are ignored, so empty input produces an empty mix. Null and empty texts count as one
    character, and long texts span multiple blocks. Rows with the same ID and text, including
    nulls, get consecutive positions. Existing columns with the same names are overwritten.
    """
    if min(block_chars, epochs) < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "block_chars and epochs must be positive, and no weight negative"
        )
    spark = docs.sparkSession
    source_names = sorted(name for name in weights if name is not None)
    offsets_df, stream_lengths = _assign_stream_offsets(docs, source_names, seed)
    requested_weights = enumerate(
        weights.get(name, 0) for name in [*source_names, None]
    )
    stream_weights = {
        stream: weight
        for stream, weight in requested_weights
        if weight and stream in stream_lengths
    }
    divisor = math.gcd(*stream_weights.values())
    stream_weights = {
        stream: weight // divisor for stream, weight in stream_weights.items()
    }
    period = sum(stream_weights.values())
    block_counts = {
        stream: -(-epochs * stream_lengths[stream] // block_chars)
        for stream in stream_weights
    }
    max_deadline = max(
        (
            deadline(block_counts[stream], stream_weights[stream], period)
            for stream in stream_weights
        ),
        default=0,
    )
    # The schedule is periodic, with a period equal to the sum of the weights.
    num_slots = min(period, max_deadline)
    slots_df = pfair_slots(spark, stream_weights, num_slots)
    slots_df = slots_df.selectExpr(
        f"source * {period} + block AS turn", "slot AS first_slot"
    )
    slot_lookup = Lookup.counted(materialize(slots_df), "turn", num_slots, values=2)
    join_key_expr = f"stream * {period} + block % weight AS turn"
    slot_expr = f"block div weight * {period} + first_slot"

    end_blocks_df = create_local_dataframe(
        spark,
        (
            (stream, weight, block_counts[stream])
            for stream, weight in stream_weights.items()
        ),
        "stream long, weight long, block long",
    )
    (end_slot,) = (
        slot_lookup.join(end_blocks_df.selectExpr("*", join_key_expr))
        .selectExpr(f"nvl(min({slot_expr}), 0)")
        .first()
    )
    weights_df = create_local_dataframe(
        spark, stream_weights.items(), "stream long, weight long"
    )
    blocks_df = (
        Lookup.counted(weights_df, "stream", len(stream_weights), values=2)
        .join(offsets_df, "left")
        .selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")
        .selectExpr("*", f"(epoch * stream_chars + start) div {block_chars} AS block")
        .selectExpr("*", join_key_expr)
    )
    # Use a decimal literal because block * period can overflow a 64-bit integer.
    decimal_period = f"{period}BD"
    return restore_columns(
        slot_lookup.join(blocks_df, "left").filter(
            f"epoch = 0 OR {slot_expr} < {end_slot}"
        ),
        docs,
        target_share=f"coalesce(weight / {max(period, 1)}, 0)",
        size="chars",
        epoch="epoch",
        block="block",
        offset=f"(epoch * stream_chars + start) % {block_chars}",
        release=f"block * {decimal_period} div weight",
        deadline=f"((block + 1) * {decimal_period} + weight - 1) div weight",
        slot=slot_expr,
        selected=f"coalesce({slot_expr} < {end_slot}, false)",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: int) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources` in mix order, with the input columns."""
    stashed_df = stash_columns(docs, doc_id="doc_id", text="text", source="source")
    selected_df = schedule_sources(stashed_df, weights, **options).filter("selected")
    return restore_columns(selected_df.orderBy("slot", "offset"), docs)


def _assign_stream_offsets(
    docs: DataFrame, source_names: list[str], seed: int
) -> tuple[DataFrame, dict]:
    """Return the rows with their ``stream`` and ``start`` offset, and the length of each stream.

    Each listed source is one stream, and all other sources share the last one. Each shuffled stream
    is split into hash ranges with separate running totals, so no task processes an entire source.
    """
    spark = docs.sparkSession
    num_ranges = 1 << (_RANGES_PER_TASK * parallelism(spark)).bit_length()
    range_expr = f"shiftright(draw, {65 - num_ranges.bit_length()})"
    streams_df = create_local_dataframe(
        spark, enumerate(source_names), "number long, source string"
    )
    df = stash_columns(
        docs, source=_SOURCE, chars=_CHARS, draw=f"xxhash64({seed}L, doc_id, text)"
    )
    df = (
        Lookup.of(streams_df, "source")
        .join(df, "left")
        .selectExpr("*", f"coalesce(number, {len(source_names)}) AS stream")
        .selectExpr("*", f"stream * {num_ranges} + {range_expr} AS stretch")
    )
    range_lookup = Lookup.of(
        df.groupBy("stream", "stretch")
        .agg(*named_columns(chars="sum(chars)"))
        .selectExpr(
            "stream",
            "stretch",
            "sum(chars) OVER (PARTITION BY stream ORDER BY stretch) - chars AS chars_before",
            "sum(chars) OVER (PARTITION BY stream) AS stream_chars",
        ),
        "stretch",
    )
    running_total_expr = (
        "sum(chars) OVER (PARTITION BY stretch ORDER BY draw ROWS UNBOUNDED PRECEDING)"
    )
    offsets_df = (
        range_lookup.select("stretch", "chars_before", "stream_chars")
        .join(df)
        .selectExpr("*", f"chars_before + {running_total_expr} - chars AS start")
    )
    return offsets_df, dict(
        range_lookup.table.select("stream", "stream_chars").distinct().collect()
    )
