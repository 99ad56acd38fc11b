"""Finding secrets, including those that only their surroundings give away.

A credential often comes in parts: an access identifier, a secret and an endpoint. Some parts are
unmistakable and always reported. The others are weak candidates, reported only if an interval join
finds a complementary part close by in the same scope. All of it is SQL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.functions import named_columns
from reelfactor.llm.columns import (
    let,
    record,
    restore_columns,
    restore_with_text,
    stash_columns,
    sanitize_text,
)
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize

MAX_PAIR_DISTANCE = 256
PLACEHOLDER = "[SECRET]"


class Rule(NamedTuple):
    """Group 1 of ``pattern`` is the value and ends the match. It must also match ``value``."""

    kind: str
    role: str
    strong: bool
    pattern: str
    value: str = "^"


def _assignment_pattern(names: str, value: str = "[A-Za-z0-9+/_.=-]+") -> str:
    return rf"(?i:{names})[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?({value})"


def _setting_pattern(names: str, value: str = r"[^\s\x22\x27,;]+") -> str:
    return "(?<![A-Za-z])" + _assignment_pattern(names, value)


_HOST = "[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_MIXED_ALPHANUMERIC = r"\A(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])"

# Spans that start together are listed in this order.
RULES = (
    Rule(
        "assign",
        "secret",
        True,
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        "^.{6}",
    ),
    Rule("access", "identifier", True, "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", "secret", True, "([0-9a-f]{24,})"),
    Rule(
        "identifier",
        "identifier",
        False,
        _setting_pattern("user(?:_?name)?|login|(?:client|key)_?id"),
    ),
    Rule("identifier", "identifier", False, r"\b(ASIA[A-Z0-9]{16})\b"),
    Rule("identifier", "identifier", False, r"://([^\s:/@]+)(?=:[^\s/@]+@)"),
    Rule(
        "secret",
        "secret",
        False,
        _setting_pattern("pass(?:word|wd|phrase)?|pwd|(?:access|secret)_?key"),
    ),
    Rule(
        "secret",
        "secret",
        False,
        "(?<![A-Za-z0-9+/_.-])([A-Za-z0-9+/_-]{20,}={0,2})",
        _MIXED_ALPHANUMERIC,
    ),
    Rule("secret", "secret", False, r"://[^\s:/@]*:([^\s/@]+)(?=@)"),
    Rule(
        "endpoint",
        "endpoint",
        False,
        _setting_pattern("host(?:name)?|server|endpoint", _HOST),
        "[.:]",
    ),
    Rule("endpoint", "endpoint", False, rf"://(?:[^\s/@]+@)?({_HOST})"),
    # A scope ends at a blank line, and before a section header of a configuration file.
    Rule(
        "boundary", "boundary", False, r"(\n)(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\]\r?\n)"
    ),
)
# Every strong part and every secret contains this, which is much quicker to look for.
_PREFILTER_PATTERN = "[:=]|[A-Za-z0-9+/_-]{20}"
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, `end`: bigint, value_start: bigint>>"
)
_CHUNK_SIZE = 256


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add ``secrets``, the spans found in ``text``, and ``redacted_text``.

    A span has a ``kind`` and the code point offsets ``start``, ``end`` (exclusive) and
    ``value_start``. Spans are ordered by start and then as in :data:`RULES`. The kinds "assign"
    (from the setting's name to the end of its value), "access" and "hex" are always reported. A
    weak "secret" is reported if an identifier or an endpoint lies at most ``reach`` code points
    away in its scope, and a weak "identifier" or "endpoint" if a secret does. A part between the
    two, or a stretch of overlapping ones, counts as one code point however long it is. Redaction
    puts one placeholder for each stretch of values.

    A null or empty text has no spans and stays as it is, and a long one is scanned whole. Results
    depend on the text alone, so other columns may be null and repeated rows get equal results. The
    added columns replace any of the same names, and an empty table stays empty. Only texts that may
    hold a secret are shuffled, and the parts of equal texts are linked once.
    """
    return restore_columns(
        _scan(docs, reach), docs, secrets="secrets", redacted_text="redacted_text"
    )


def redact_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """The same rows and columns, with each text redacted as by :func:`find_secrets`."""
    return restore_with_text(_scan(docs, reach), docs, "redacted_text")


def _scan(docs: DataFrame, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be positive")
    rows = stash_columns(docs, text=f"if(text IS NULL, NULL, {sanitize_text('text')})")
    telling = " OR ".join(
        f"text RLIKE r'{rule.pattern}'"
        for rule in RULES
        if rule.strong or rule.role == "secret"
    )
    suspect = f"coalesce(text RLIKE r'{_PREFILTER_PATTERN}' AND ({telling}), false)"
    suspects = materialize(
        rows.filter(suspect).selectExpr("*", "sha2(text, 256) AS digest")
    )

    parts = materialize(_parts(suspects.select("digest", "text").distinct()))
    reported = parts.filter("strong").unionByName(_find_paired_parts(parts, reach))
    found = Lookup.of(_aggregate_findings(reported), "digest").join(suspects, "left")
    no_spans = f"cast(array() AS {_SPANS_TYPE})"
    return found.selectExpr(
        *rows.columns,
        f"coalesce(secrets, {no_spans}) AS secrets",
        f"if(secrets IS NULL, text, {_redacted_text_expr()}) AS redacted_text",
    ).union(rows.filter(f"NOT {suspect}").selectExpr("*", no_spans, "text"))


def _rule_matches(number: int, rule: Rule) -> str:
    """A rule's matches in ``text``, each with the distance from the end of the one before."""
    match = record(
        rule=str(number),
        place="i",
        step="length(gaps[i]) + length(found)",
        width=f"length({'found' if rule.strong else 'contents[i]'})",
        value_width="length(contents[i])",
        valid=f"contents[i] RLIKE r'{rule.value}'",
    )
    located = let(
        f"transform(regexp_extract_all(text, r'{rule.pattern}', 0), (found, i) -> {match})",
        gaps=f"split(text, r'{rule.pattern}')",
        contents=f"regexp_extract_all(text, r'{rule.pattern}', 1)",
    )
    return f"if(text RLIKE r'{rule.pattern}', {located}, array())"


def _rule_field(field: str) -> str:
    return f"array({', '.join(repr(getattr(rule, field)) for rule in RULES)})[rule] AS {field}"


def _parts(texts: DataFrame) -> DataFrame:
    """One row per match, with its offsets and the number of its scope.

    ``spot`` is where it would lie if each stretch of overlapping parts were a single code point.
    """
    matches = ", ".join(
        _rule_matches(number, rule) for number, rule in enumerate(RULES)
    )
    in_order = "OVER (PARTITION BY digest ORDER BY start, rule ROWS BETWEEN UNBOUNDED PRECEDING"
    so_far = f"{in_order} AND CURRENT ROW)"
    before = f"{in_order} AND 1 PRECEDING)"
    return (
        texts.selectExpr("digest", f"inline(concat({matches}))")
        .repartition("digest")
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY digest, rule ORDER BY place) AS stop"
        )
        .filter("valid")
        .selectExpr(
            "digest",
            "rule",
            *map(_rule_field, ("kind", "role", "strong")),
            "stop - width AS start",
            "stop - value_width AS value_start",
            "stop",
        )
        .selectExpr(
            "*",
            f"count_if(role = 'boundary') {so_far} AS scope",
            f"max(if(strong, stop, 0)) {so_far} AS strong_until",
        )
        .filter("role <> 'boundary' AND (strong OR stop > strong_until)")
        .selectExpr("*", f"start - coalesce(max(stop) {before}, 0) AS gap")
        .selectExpr("*", f"sum(greatest(gap + 1, 0)) {so_far} AS spot")
        .drop("strong_until", "gap")
    )


def _find_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complementary part within reach in their scope.

    Spots are cut into cells as wide as the reach. A part meets only the spots in its own cell and
    the two beside it, so the join stays linear in a text made of nothing but credentials.
    """
    cell = f"spot div {reach + 1}"
    weak = parts.filter("NOT strong").selectExpr(
        "*", f"explode(sequence({cell} - 1, {cell} + 1)) AS cell"
    )
    spots = (
        parts.groupBy("digest", "scope", "spot", "role")
        .agg(*named_columns(last_start="max(start)", first_stop="min(stop)"))
        .selectExpr("*", f"{cell} AS cell")
    )
    completes = F.expr(f"""
        part.digest = other.digest AND part.scope = other.scope AND part.cell = other.cell
        AND (part.role = 'secret') <> (other.role = 'secret')
        AND (other.last_start >= part.stop OR other.first_stop <= part.start)
        AND abs(other.spot - part.spot) - 1 <= {reach}
    """)
    linked = weak.alias("part").join(spots.alias("other"), completes, "left_semi")
    # Two rules of one kind may find the same span.
    same_span = [name for name in parts.columns if name != "rule"]
    return linked.groupBy(*same_span).agg(*named_columns(rule="min(rule)"))


def _aggregate_findings(reported: DataFrame) -> DataFrame:
    """Per text: its spans, the stretches that precede values, and where the last value stops."""
    before = (
        "ORDER BY value_start, rule ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    span = record(kind="kind", start="start", end="stop", value_start="value_start")
    stretch = record(start="coalesce(hidden_until, 0)", stop="value_start")
    return (
        reported.selectExpr(
            "*", f"max(stop) OVER (PARTITION BY digest {before}) AS hidden_until"
        )
        .groupBy("digest")
        .agg(
            *named_columns(
                secrets=f"sort_array(collect_list(struct(start, rule, {span} AS span))).span",
                stretches=(
                    f"sort_array(collect_list(if(value_start <= hidden_until, NULL, {stretch})))"
                ),
                tail="max(stop)",
            )
        )
    )


def _redacted_text_expr() -> str:
    """Join the stretches around the values. Cutting them from chunks avoids rescanning the text."""
    chunks = f"slice(chunks, int(it.start div {_CHUNK_SIZE}) + 1, int((it.stop - it.start) div {_CHUNK_SIZE}) + 2)"
    stretch = f"substr(concat_ws('', {chunks}), it.start % {_CHUNK_SIZE} + 1, it.stop - it.start)"
    pieces = f"transform(stretches, it -> {stretch}), substr(text, tail + 1)"
    return let(
        f"concat_ws('{PLACEHOLDER}', {pieces})",
        chunks=f"regexp_extract_all(text, '(?s).{{1,{_CHUNK_SIZE}}}', 0)",
    )
