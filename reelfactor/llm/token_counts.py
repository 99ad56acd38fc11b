"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

from reelfactor.llm.arrays import segment_sums
from reelfactor.llm.columns import sanitize_text
from reelfactor.llm.segments import SEGMENT_CHUNK_SIZE, SegmentCache, read_model
from reelfactor.llm.word_splits import (
    PlainWordPreprocessor,
    has_plain_added_tokens,
    build_split_table,
)
from reelfactor.llm.workers import apply_in_chunks, cache_per_worker

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "byte_fallback",
    "ignore_merges",
    "continuing_subword_prefix",
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the tokenizers library produces for each full text.

    ``tokenizer_path`` points to a BPE model's JSON file. No special tokens are added, and one that
    appears in the text counts as a single token. Null and empty texts have zero tokens. Rows are
    processed independently without a shuffle, so duplicates and nulls in other columns are allowed.
    Counting takes O(n log n) even for a text that is one long word. An existing ``n_tokens`` column
    is replaced, and empty input produces empty output.
    """
    tokenizer_json = read_model(tokenizer_path).decode()
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"{tokenizer_path} must be a byte-pair model without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if not has_plain_added_tokens(spec):
        raise ValueError(
            f"the added tokens of {tokenizer_path} must match their exact strings"
        )
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)
    counts = apply_in_chunks(
        lambda texts: get_counter().count(texts),
        sanitize_text(text_col),
        "bigint",
        SEGMENT_CHUNK_SIZE,
    )
    return docs.withColumn("n_tokens", counts)


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    Symbols are kept in a linked list and candidate pairs in a heap. Stale heap entries, whose
    symbols have changed since they were pushed, are skipped. ``symbols`` is modified in place.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, position) for position, rank in pair_ranks if rank is not None]
    heapify(heap)
    # One sentinel covers both ends: it follows the last symbol and is also at index -1.
    symbols.append(None)
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = None
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts BPE tokens.

    Normalization and pre-tokenization use the tokenizers library, so Unicode handling matches it.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._known = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        tokenizer = tokenizers.Tokenizer.from_str(description)
        self._normalizer = tokenizer.normalizer or tokenizers.normalizers.Sequence([])
        self._splitter = tokenizer.pre_tokenizer or tokenizers.pre_tokenizers.Sequence(
            []
        )
        self._plain_words = PlainWordPreprocessor(spec, tokenizer)
        self._cache = SegmentCache(
            build_split_table(spec), self._count_segments, pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._cache.results(texts)
        return pa.array(segment_sums(counts.to_numpy(), offsets))

    def _count_segments(self, segments: list[str]) -> list[int]:
        return [
            self._count_word(word) if word else self._count_mixed(segment)
            for segment, word in zip(
                segments, map(self._plain_words.of, segments), strict=True
            )
        ]

    def _count_mixed(self, segment: str) -> int:
        spans = self._added.split(segment)
        normalized = filter(None, map(self._normalizer.normalize_str, spans))
        words = (
            word
            for text in normalized
            for word, _ in self._splitter.pre_tokenize_str(text)
        )
        return len(spans) - 1 + sum(map(self._count_word, words))

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self._word_end]
        if not self._known.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._known]
        return len(symbols) - count_merges(symbols, self._ranks)
