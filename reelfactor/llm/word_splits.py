"""Find boundaries where text can be split without changing a Hugging Face tokenizer's output."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import tokenizers

# Pre-tokenization pattern for BPE tokenizers that use an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never use context across ASCII whitespace or punctuation.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_MAX_SPACE_CODE_POINT = 0x3000
# Sentinel for letters that don't simply continue a word. Pre-tokenized words never contain spaces.
_UNUSUAL = " "


def build_split_table(spec: dict) -> np.ndarray:
    """Build a lookup table of byte pairs between which the tokenizer in ``spec`` always splits.

    The standard patterns split before whitespace and between a letter and punctuation. Any other
    tokenizer configuration gets no split points, so each text is tokenized whole.
    """
    can_split = np.zeros((256, 256), bool)
    *leading_steps, last_step = _steps(spec["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    if (
        last_step["type"] != "ByteLevel"
        or last_step["add_prefix_space"]
        or leading_steps != ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        or any(
            step not in _LOCAL_NORMALIZERS
            for step in _steps(spec["normalizer"], "normalizers")
        )
        or not has_plain_added_tokens(spec)
    ):
        return can_split

    can_split[:, _last_bytes(string.whitespace)] = True
    if not leading_steps:
        # Whitespace is preserved, so runs of it (including non-ASCII) must not be split.
        can_split[
            _last_bytes(filter(str.isspace, map(chr, range(_MAX_SPACE_CODE_POINT + 1))))
        ] = False
    can_split[
        np.ix_(_last_bytes(string.ascii_letters), _last_bytes(string.punctuation))
    ] = True
    for token in spec["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            can_split[pair] = False
    return can_split


class PlainWordPreprocessor(dict):
    """Fast path to normalize and pre-tokenize alphabetic words with an optional leading space.

    The tokenizers library takes four times as long to normalize and pre-tokenize such a word as to
    apply its BPE merges, so this class calls it once per letter and caches results by code point.
    """

    def __init__(self, spec: dict, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self._library = tokenizer
        added_tokens = (token["content"].strip() for token in spec["added_tokens"])
        self._applies = build_split_table(spec).any() and all(
            token and not token.isalpha() for token in added_tokens
        )
        if self._applies:
            self[ord(" ")] = self._prepared(" a")[0][:-1]

    def of(self, segment: str) -> str | None:
        """Return the single pre-tokenized word, or None if the segment needs the full tokenizer."""
        is_plain = self._applies and segment.removeprefix(" ").isalpha()
        if is_plain and unicodedata.is_normalized("NFC", segment):
            word = segment.translate(self)
            return None if _UNUSUAL in word else word
        return None

    def __missing__(self, code_point: int) -> str:
        word, *extra_words = self._prepared(f"a{chr(code_point)}a")
        self[code_point] = (
            word[1:-1] if word[0] == word[-1] == "a" and not extra_words else _UNUSUAL
        )
        return self[code_point]

    def _prepared(self, text: str) -> list[str]:
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]


def has_plain_added_tokens(spec: dict) -> bool:
    """Return whether all added tokens are matched literally, regardless of surrounding text."""
    options = ["single_word", "lstrip", "rstrip"] + (
        ["normalized"] if spec["normalizer"] else []
    )
    return not any(
        token[option] for token in spec["added_tokens"] for option in options
    )


def _steps(stage: dict | None, field: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[field] if stage["type"] == "Sequence" else [stage]
    )


def _last_bytes(characters: Iterable[str]) -> list[int]:
    return [character.encode()[-1] for character in characters]
