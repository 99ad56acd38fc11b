import random
from collections import Counter

import pytest

from reelfactor.llm import queries, sql
from reelfactor.llm.quality import (
    QualityRules,
    judge_quality,
    filter_by_quality,
    text_statistics,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
    split_words,
)
from tests.llm.statements import run_statement


def brute_force_statistics(text, width):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(width)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


@pytest.mark.parametrize("width", [8, 5])
def test_statistics_match_brute_force(spark, width):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "# "], [9, 4, 1], k=n))
        for n in range(0, 300, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        "ab c " * 4 + "a bc " * 4,
    ]
    texts.append(generate_prose(1, 30_000) * 2)
    stats_df = text_statistics(
        documents(spark, texts), QualityRules(repeat_window=width)
    )
    for text, row in zip(texts, collect_sorted_by_id(stats_df), strict=True):
        expected = brute_force_statistics(text, width)
        assert {name: row[name] for name in expected} == expected


def test_report_matches_reference_sql(spark, supplied):
    expected = run_statement(sql.load_sql("text_statistics"), supplied("sf0.01"))
    report = queries.quality_report(spark, supplied("sf0.01"))
    assert_same_rows(report.select(expected.column_names).toArrow(), expected)


def test_each_rule_removes_only_matching_lines(spark):
    violations = {
        "navigation": [
            "Home | About us | Contact.",
            "Start > Books > Poetry",
            "Read more »",
        ],
        "boilerplate": [
            "This site uses cookies.",
            "© 2020 Nobody. All Rights Reserved.",
        ],
        "punctuation": ["words without any end", "BUY!! NOW!! CHEAP!! PILLS!!"],
    }
    valid_lines = [
        generate_prose(1, 200),
        "",
        "She said: “Go home.”",
        "これは文です。",
        "A sentence ends here. and a stray word follows",
        "If a > b and b > c, then it follows from what was said above that a is the largest.",
        generate_prose(2, 20)
        + " "
        + generate_prose(3, 20)
        + " The privacy policy was the subject of the trial.",
    ]
    lines = [
        *violations["navigation"],
        *valid_lines,
        *violations["boilerplate"],
        *violations["punctuation"],
    ]
    (row,) = collect_sorted_by_id(judge_quality(documents(spark, ["\n".join(lines)])))
    assert row["clean_text"] == "\n".join(valid_lines)
    assert {rule: row[f"n_{rule}_lines"] for rule in violations} == {
        rule: len(rule_lines) for rule, rule_lines in violations.items()
    }
    assert row["kept"]


def test_assigns_quality_verdicts(spark):
    clean_text = generate_prose(1, 40)
    cases = {
        clean_text: "clean",
        clean_text + "\n" + "x" * (len(clean_text) - 1): "clean",
        clean_text + "\n" + "x" * len(clean_text): "lost_too_much",
        generate_prose(1, 19): "too_short",
        None: "too_short",
        "": "too_short",
        clean_text + " " + clean_text: "repetitive",
    }
    rows = collect_sorted_by_id(judge_quality(documents(spark, cases)))
    assert [row["verdict"] for row in rows] == list(cases.values())
    assert [row["kept"] for row in rows] == [
        verdict == "clean" for verdict in cases.values()
    ]
    strict_df = judge_quality(
        documents(spark, cases), QualityRules(max_lost_percent=10)
    )
    assert strict_df.filter("kept").count() == 1


def test_filter_updates_only_text_and_length_columns(spark):
    clean_text = generate_prose(1, 60)
    rows = [
        (1, clean_text + "\nMenu", 0, "mine"),
        (None, clean_text, None, None),
        (3, None, 5, "x"),
    ]
    docs = table(spark, rows, "doc_id long, text string, n_chars int, kept string")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert [tuple(row.values()) for row in collect_sorted_by_id(filtered_df)] == [
        (None, clean_text, len(clean_text), None),
        (1, clean_text, len(clean_text), "mine"),
    ]


def test_verdicts_agree_with_quality_labels(spark, supplied):
    labels = spark.read.parquet(f"{supplied('sf0.01')}/labels.parquet")
    labelled_df = queries.quality_report(spark, supplied("sf0.01")).join(
        labels, "doc_id"
    )
    counts = Counter(
        map(
            tuple,
            labelled_df.filter("n_words >= 20").select("quality", "kept").collect(),
        )
    )
    assert counts[1, True] > 20 * counts[1, False]
    assert counts[0, False] > 20 * counts[0, True]
