"""Quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

All rules are row-level SQL expressions, so there is no shuffle and no Python on the executors.
A word is a run of characters other than ASCII whitespace, and lines end at ``\\n``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure
from reelfactor.llm.columns import (
    let,
    record,
    restore_with_text,
    stash_columns,
    sanitize_text,
    with_struct_fields,
)

_SPACE = r"[\x20\x09-\x0D]"
_NON_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"
# Terminal punctuation and any closing quotes or brackets. Some scripts use no space after it.
_SENTENCE_END = r"[.!?…][\x22\x27”’»)\]]{0,3}(?:\s|\z)|[。！？؟۔।]"
_MARK_RUN = r"[!?#*$%&@^~=+<>]{2,}"
_MENU_SEPARATOR = r"[|·•›]|\s[>/]\s"

# Labels of standalone navigation links, and boilerplate phrases that sites repeat on every page.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "follow us on",
    "add to cart",
    "click here",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Percentages are integers so that comparisons are exact."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    max_mark_run_percent: int = 50
    max_menu_item_words: int = 4
    max_notice_words: int = 30


def text_statistics(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add statistics computed over the full ``text``, treating null as empty.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a
    repeated n-gram) and ``base_failed`` (too few words, or too many repeated words).
    """
    counts = record(
        n_words="n",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(length(body) - length(regexp_replace(body, r'{_SYMBOLS}+', '')))",
        n_dup_lines="bigint(size(worded) - size(array_distinct(worded)))",
        n_repeat_words="repeated",
        base_failed=f"n < {rules.min_words} OR 100 * repeated > {rules.max_repeat_percent} * n",
    )
    statistics = let(
        counts,
        body=sanitize_text("text"),
        words=f"array_remove(split(body, r'{_SPACE}+'), '')",
        n="bigint(size(words))",
        worded=f"filter(split(body, '\\n'), line -> line RLIKE r'{_NON_SPACE}')",
        repeated=_count_repeated_words("words", rules.repeat_window),
    )
    return with_struct_fields(docs, statistics)


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, which is ``text`` with failing lines removed, and per-rule line counts.

    A line is counted under the first rule it fails. Blank lines always pass, and a null text
    becomes an empty string.

    - ``n_navigation_lines``: short items between separators, or a standalone link like "Read more".
    - ``n_boilerplate_lines``: short lines that contain a boilerplate phrase.
    - ``n_punctuation_lines``: lines with no sentence-ending punctuation, or too many symbol runs.
    """
    word_count = f"regexp_count(line, r'{_NON_SPACE}+')"
    nav_link_pattern = rf"(?i)\A\W{{0,4}}(?:{'|'.join(NAVIGATION_LINES)})\W{{0,4}}\z"
    has_boilerplate = " OR ".join(
        f"contains(lowered, '{phrase}')" for phrase in BOILERPLATE_PHRASES
    )
    is_menu = let(
        f"marks >= 2 AND {word_count} - marks <= (marks + 1L) * {rules.max_menu_item_words}",
        marks=f"regexp_count(line, r'{_MENU_SEPARATOR}')",
    )
    is_symbol_heavy = let(
        f"runs >= 2 AND 100L * runs > {rules.max_mark_run_percent}L * {word_count}",
        runs=f"regexp_count(line, r'{_MARK_RUN}')",
    )
    failure_conditions = {
        "navigation": f"{is_menu} OR line RLIKE r'{nav_link_pattern}'",
        "boilerplate": (
            f"{let(has_boilerplate, lowered='lower(line)')} AND {word_count} <= {rules.max_notice_words}"
        ),
        "punctuation": f"NOT line RLIKE r'{_SENTENCE_END}' OR {is_symbol_heavy}",
    }
    verdict_expr = first_failure(
        "fine", fine=f"NOT line RLIKE r'{_NON_SPACE}'", **failure_conditions
    )
    removed_counts = {
        f"n_{rule}_lines": f"bigint(size(verdicts) - size(array_remove(verdicts, '{rule}')))"
        for rule in failure_conditions
    }
    kept_lines = "filter(all_lines, (line, place) -> verdicts[place] = 'fine')"
    result_struct = let(
        record(clean_text=f"concat_ws('\\n', {kept_lines})", **removed_counts),
        all_lines=f"split({sanitize_text('text')}, '\\n')",
        verdicts=f"transform(all_lines, line -> {verdict_expr})",
    )
    return with_struct_fields(docs, result_struct)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the columns of :func:`text_statistics` and :func:`clean_lines`, and a quality verdict.

    ``lost_chars`` counts the characters removed by cleaning. ``verdict`` is "too_short",
    "repetitive", "lost_too_much" or "clean", and ``kept`` is true only for "clean". Each row is
    evaluated independently on its full text, so duplicate rows get the same verdict and other
    columns may be null. Null and empty texts are "too_short". Existing columns with the same names
    are replaced, and empty input returns no rows.
    """
    removed_chars = f"bigint(length({sanitize_text('text')}) - length(clean_text))"
    verdict_expr = first_failure(
        "clean",
        too_short=f"n_words < {rules.min_words}",
        repetitive="base_failed",
        lost_too_much=f"100 * lost > {rules.max_lost_percent} * (lost + length(clean_text))",
    )
    result_struct = let(
        record(lost_chars="lost", verdict="outcome", kept="outcome = 'clean'"),
        lost=removed_chars,
        outcome=verdict_expr,
    )
    return with_struct_fields(
        clean_lines(text_statistics(docs, rules), rules), result_struct
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass :func:`judge_quality`, with the input columns and cleaned text."""
    evaluated = judge_quality(stash_columns(docs, text="text"), rules)
    return restore_with_text(evaluated.filter("kept"), docs, "clean_text")


def _count_repeated_words(words_expr: str, ngram_size: int) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams in O(n log n) time.

    N-grams are compared by 64-bit hash, and sorting makes duplicates adjacent. The duplicates'
    start positions are then sorted, and each counts the words up to the next start or its own end.
    """
    is_duplicate = (
        "get(ranked, i - 1).code <=> item.code OR get(ranked, i + 1).code <=> item.code"
    )
    span_lengths = f"transform(starts, (first, i) -> least({ngram_size}, get(starts, i + 1) - first))"
    count_expr = let(
        f"aggregate({span_lengths}, 0L, (total, part) -> total + part)",
        ranked=f"sort_array(transform(codes, (code, i) -> {record(code='code', place='i')}))",
        starts=f"sort_array(filter(ranked, (item, i) -> {is_duplicate}).place)",
    )
    guarded_count_expr = let(
        f"if(size(array_distinct(codes)) = size(codes), 0L, {count_expr})",
        codes=(
            f"transform(sequence(1, size({words_expr}) - {ngram_size - 1}),"
            f" i -> xxhash64(slice({words_expr}, i, {ngram_size})))"
        ),
    )
    return f"if(size({words_expr}) <= {ngram_size}, 0L, {guarded_count_expr})"
