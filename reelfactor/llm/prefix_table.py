"""Linear-time, left-to-right byte-pair encoding (BPE) that applies no merges to the input text.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation returns the same two tokens. Each prefix of a text thus
has one possible last token: the only piece ending there that is compatible with the last token of
the prefix before it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

_MAX_CACHED_PAIRS = 2**17


class PrefixTable:
    """Tokenizer equivalent to BPE merging by ``ranks``: lowest rank first, leftmost on ties."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._histories = {}
        self._automaton = ahocorasick.Automaton()
        for piece in ranks:
            history = self._history(piece)
            # Skip pieces that do not encode to themselves, since merging never produces them.
            if len(history) == len(piece) > 1:
                self._histories[piece] = history
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. An out-of-vocabulary character becomes its own token."""
        last_tokens = self.last_tokens(text)
        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(last_tokens[end])
            end -= len(last_tokens[end])
        return pieces[::-1]

    def last_tokens(self, text: str) -> list[str]:
        """Return each prefix's last token: a compatible longer match, or its last character."""
        tokens = list(text)
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        pair_cache, last_match_end = self._verdicts, -1
        for end, piece in self._automaton.iter(text) if self._histories else ():
            if end == last_match_end:
                continue
            if end >= len(piece):
                pair = tokens[end - len(piece)], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self.are_compatible(*pair)
                if not is_compatible:
                    continue
            tokens[end], last_match_end = piece, end
        return tokens

    def are_compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self._histories.get(left) or self._history(left))
        right_steps = iter(self._histories.get(right) or self._history(right))
        left_rank, _, left_symbol = next(left_steps)
        right_rank, right_symbol, _ = next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_symbol, _ = next(right_steps)
            elif left_rank < math.inf:
                left_rank, _, left_symbol = next(left_steps)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) at each step of encoding a piece."""
        symbols, history = list(piece), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            rank = min(ranks, default=math.inf)
            history.append((rank, symbols[0], symbols[-1]))
            if rank == math.inf:
                return history
            index = ranks.index(rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
