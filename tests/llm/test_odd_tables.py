"""Contract tests for all operators: empty tables, duplicate rows and passthrough columns."""

import pytest

from reelfactor.llm.credentials import find_secrets
from reelfactor.llm.fingerprints import Fingerprinter
from reelfactor.llm.html_templates import extract_main_text
from reelfactor.llm.mixing import compute_balanced_weights, schedule_sources
from reelfactor.llm.near_duplicates import duplicate_groups
from reelfactor.llm.pieces import decode_pieces, encode_pieces
from reelfactor.llm.quality import judge_quality
from reelfactor.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from reelfactor.llm.token_counts import count_tokens
from reelfactor.llm.token_store import write_token_store
from reelfactor.llm.warc_reader import read_warc
from reelfactor.llm.warc_writer import write_warc
from reelfactor.scratch import scratch_dir
from tests.llm.corpora import generate_prose, table

SCHEMA = (
    "doc_id long, text string, source string, page_id long, url string, html string"
)
# Names that the operators use for output or intermediate columns.
CLASHING = """kept Verdict n_words body words line n i col pos digest secrets redacted_text start
    ids decoded n_tokens fingerprint node root payload slot block weight epoch part copy host
    template original_id count _salt _aside_0 dotted.name""".split()


def stored_and_fetched(docs):
    store = write_token_store(
        docs, scratch_dir(docs.sparkSession, "tokens"), WORD_TOKENIZER, 1
    )
    return store.fetch(store.keys(), "copy")


def archived_and_read(pages):
    archives = write_warc(pages, scratch_dir(pages.sparkSession, "warc"))
    return read_warc(archives).select("record_type", "url", "payload")


OPERATORS = {
    "quality": judge_quality,
    "token_store": stored_and_fetched,
    "fingerprints": Fingerprinter().add,
    "mixing": lambda docs: schedule_sources(docs, compute_balanced_weights(docs)),
    "token_counts": lambda docs: count_tokens(docs, WORD_TOKENIZER),
    "secrets": find_secrets,
    "pieces": lambda docs: decode_pieces(encode_pieces(docs, PIECE_MODEL), PIECE_MODEL),
    "warc": archived_and_read,
    "html": extract_main_text,
    "near_duplicates": duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, name):
    # The password is a dummy test value.
    text = generate_prose(1, 30) + " password=made-up-1"
    rows = [
        (None,) * 6,
        (1, "", "", 1, "", ""),
        *[(2, text, "s", 2, "//h.test", text)] * 2,
    ]
    baseline_df = OPERATORS[name](table(spark, rows, SCHEMA))
    expected = sorted(map(repr, baseline_df.collect()))
    assert len(expected) == len(rows)

    extra_cols = (f"map('own', '{column}') AS `{column}`" for column in CLASHING)
    wide_df = OPERATORS[name](table(spark, rows, SCHEMA).selectExpr("*", *extra_cols))
    assert len({column.lower() for column in wide_df.columns}) == len(wide_df.columns)
    passthrough_cols = [
        column for column in wide_df.columns if column not in baseline_df.columns
    ]
    is_unchanged = " AND ".join(
        ["true", *(f"`{column}`['own'] = '{column}'" for column in passthrough_cols)]
    )
    assert (
        sorted(
            map(repr, wide_df.where(is_unchanged).select(baseline_df.columns).collect())
        )
        == expected
    )

    empty_df = OPERATORS[name](table(spark, [], SCHEMA))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


@pytest.mark.parametrize("name", ["quality", "secrets"])
def test_quality_and_secrets_plans_have_no_python_udfs(spark, name, capsys):
    OPERATORS[name](table(spark, [(1, "text")])).explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
