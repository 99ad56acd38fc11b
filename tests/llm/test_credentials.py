"""All credentials in this file are fake test values and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from reelfactor.llm import queries
from reelfactor.llm.credentials import PLACEHOLDER, RULES, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_SECRET = "madeUp0" * 5
FAKE_HEX_SECRET = "0123456789abcdef" * 2
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def find_base_spans(text):
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[match.lastindex or 0]) >= min_lengths[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text, max_distance):
    """Find the expected spans by comparing each weak credential part with every other part."""
    parts = [
        (
            match.start(0 if rule.strong else 1),
            rule_index,
            match.end(),
            match.start(1),
            rule,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "")
        if re.search(rule.value, match[1])
    ]
    boundaries = [part[0] for part in parts if part[4].role == "boundary"]
    strong = [part for part in parts if part[4].strong]
    weak = [
        part
        for part in parts
        if not part[4].strong
        and part[4].role != "boundary"
        and not any(other[0] <= part[0] and part[2] <= other[2] for other in strong)
    ]

    interior = {pos for part in strong + weak for pos in range(part[0] + 1, part[2])}

    def is_complement(part, other):
        start = min(part[2], other[2])
        stop = max(part[0], other[0])
        # The run covering the second part may start before it; don't count that as distance.
        distance = sum(pos not in interior for pos in range(start, stop)) - (
            stop in interior
        )
        return (
            (part[4].role == "secret") != (other[4].role == "secret")
            and start <= stop
            and distance <= max_distance
            and not any(
                min(part[0], other[0]) < pos < max(part[0], other[0])
                for pos in boundaries
            )
        )

    linked = [
        part
        for part in weak
        if any(is_complement(part, other) for other in strong + weak)
    ]
    reported = sorted(strong + linked)
    spans = (
        (rule.kind, start, end, value_start)
        for start, _, end, value_start, rule in reported
    )
    return list(dict.fromkeys(spans))


def redact_spans(text, spans):
    masked = {
        pos for _, _, end, value_start in spans for pos in range(value_start, end)
    }
    pieces = (
        char if pos not in masked else "" if pos - 1 in masked else PLACEHOLDER
        for pos, char in enumerate(text or "")
    )
    return text and "".join(pieces)


def test_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(3)
    pieces = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        FAKE_HEX_SECRET,
        "token",
        "PassWord",
        "api_key",
        "user",
        "host",
        "pwd",
    ]
    pieces += ["=", " = ", ": ", '"', " ", " ", "\n", "\n\n"]
    pieces += ["😀 ", "abc", "db.test", "x://", "@", " " * 30]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)
    ]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts), reach=40))
    for text, row in zip(texts, rows, strict=True):
        spans = [tuple(span.values()) for span in row["secrets"]]
        assert [
            span[:3] for span in spans if span[0] in BASE_PATTERNS
        ] == find_base_spans(text)
        assert spans == brute_force_spans(text, 40)
        assert row["redacted_text"] == redact_spans(text, spans)
    assert {span["kind"] for row in rows for span in row["secrets"]} > {
        *BASE_PATTERNS,
        "secret",
        "endpoint",
    }


def test_weak_parts_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"a build id {FAKE_SECRET} alone": [],
        "user = alice at https://db.example.test": [],
        f"{FAKE_ACCESS_KEY} goes with {FAKE_SECRET}": ["access", "secret"],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET}": ["access", "secret"],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        f"[one]\nuser = alice\n[two]\nid {FAKE_SECRET}": [],
        "postgres://alice:pw@db.example.test:5432/shop": [
            "identifier",
            "secret",
            "endpoint",
        ],
        "host: db.example.test\npassword: made-up": ["endpoint", "assign"],
        generate_prose(1, 500): [],
    }
    rows = collect_sorted_by_id(find_secrets(documents(spark, cases)))
    assert [[span["kind"] for span in row["secrets"]] for row in rows] == list(
        cases.values()
    )


def test_links_credential_parts_across_long_values(spark):
    template = (
        "aws_access_key_id = {}\naws_session_token = {}\naws_secret_access_key = {}\n"
    )
    texts = [
        template.format("ASIA" + "MADEUP00" * 2, FAKE_SECRET * n, FAKE_SECRET)
        for n in (1, 20, 2000)
    ]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    assert [row["redacted_text"] for row in rows] == [
        template.format(*[PLACEHOLDER] * 3)
    ] * 3
    for row in rows:
        assert [span["kind"] for span in row["secrets"]] == [
            "identifier",
            "assign",
            "secret",
        ]


def test_redacts_long_text_with_many_credentials(spark):
    line = "é user=u{0} pwd=p{0}\n"
    (row,) = collect_sorted_by_id(
        find_secrets(documents(spark, ["".join(map(line.format, range(20_000)))]))
    )
    assert len(row["secrets"]) == 40_000
    assert row["redacted_text"] == f"é user={PLACEHOLDER} pwd={PLACEHOLDER}\n" * 20_000


def test_redaction_preserves_all_rows_and_columns(spark):
    raw = f"token = '{FAKE_HEX_SECRET}'."
    redacted = f"token = '{PLACEHOLDER}'."
    rows = [(None, raw, 0, "a"), (1, raw, 0, "b"), (1, raw, 0, "b"), (2, None, 9, None)]
    docs = table(spark, rows, "doc_id long, text string, n_chars long, secrets string")
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(redact_secrets(docs))
    ] == [
        (None, redacted, len(redacted), "a"),
        (1, redacted, len(redacted), "b"),
        (1, redacted, len(redacted), "b"),
        (2, None, None, None),
    ]


def test_report_includes_all_base_pattern_spans(spark, supplied):
    docs = pq.read_table(f"{supplied('sf0.01')}/documents.parquet").sort_by("doc_id")
    rows = collect_sorted_by_id(queries.secret_spans(spark, supplied("sf0.01")))
    for text, row in zip(docs["text"].to_pylist(), rows, strict=True):
        spans = [":".join(map(str, span)) for span in find_base_spans(text)]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
    assert any(row["spans"] for row in rows)
