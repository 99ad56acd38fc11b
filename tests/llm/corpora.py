"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelfactor.scratch import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "a",
    "  two  words  ",
    "It's 42 o'clock, isn't it?! We'll see... 'S 'RE",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301mark ﬁne",
    "no\u00a0break\u2003space\u2028line\u0085next \u00a0 \x1cfile\x00nul",
    "日本語のテキスト。한국어 😀👩‍👩‍👧 𝔘𝔫𝔦",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "tabs\tand\r\nreturns;\r\n" + " " * 37 + "indent ▁mark▁▁ ",
    "a" * 301 + " " + "ab" * 200 + "!" * 50,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random words grouped into sentences and lines."""
    rng = random.Random(seed)
    pieces = []
    for i in range(1, num_words + 1):
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        pieces.append(word + (".\n" if i % 24 == 0 else ". " if i % 8 == 0 else " "))
    return "".join(pieces).rstrip(". \n") + "."


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random strings from edge-case characters and fragments."""
    rng = random.Random(seed)
    pieces = [*"abethinsAE  \n\t'.,!|<>01é▁Σ\u0301\u00a0\u3000😀"]
    pieces += ["'s", "   ", "<|endoftext|>", "ing"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[key] is not None, row[key]))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}
