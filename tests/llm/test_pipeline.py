from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelfactor.llm.credentials import PLACEHOLDER
from reelfactor.llm.queries import PIECE_MODEL
from reelfactor.llm.segments import read_model
from tests.llm.corpora import replace_random_words, generate_prose, table
from tests.llm.test_odd_tables import CLASHING

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, slot string"
)


def run(spark, data_dir, rows):
    docs = table(spark, rows, SCHEMA)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))
    stages = [
        pq.read_table(data_dir / "stages" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.column_names == docs.columns for stage in stages[:-1])
    assert result.count() == len(stages[-1])
    return [{row["doc_id"]: row for row in stage.to_pylist()} for stage in stages]


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 1200) for doc_id in range(90)}
    texts |= {
        90: None,
        91: "Too short.",
        92: "spam " * 100,
        93: texts[0],
        None: generate_prose(95, 50),
    }
    texts[94] = "Home | Shop | Help\n" + replace_random_words(texts[1], 0, 3)
    # The credential is a dummy test value.
    texts[2] += "\nThe api_key = made-up-key is here."
    sources = {
        doc_id: "small" if doc_id is None or doc_id < 20 else "large"
        for doc_id in texts
    }
    rows = [
        (doc_id, text, None, sources[doc_id], 0, "own")
        for doc_id, text in texts.items()
    ]
    cleaned, deduplicated, redacted, mixed, encoded = run(
        spark, tmp_path, rows + rows[5:7]
    )

    assert texts.keys() - cleaned.keys() == {90, 91, 92}
    assert "Home" not in cleaned[94]["text"]
    assert cleaned.keys() - deduplicated.keys() == {93, 94}
    assert [
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    ] == [2]
    assert redacted[2]["text"].endswith(f"api_key = {PLACEHOLDER} is here.")
    counts = Counter(row["source"] for row in mixed.values())
    assert counts["small"] == 21 and counts["large"] == pytest.approx(52, abs=3)
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())
    reference_tokenizer = SentencePieceProcessor(model_proto=read_model(PIECE_MODEL))
    assert {doc_id: row["ids"] for doc_id, row in encoded.items()} == {
        doc_id: reference_tokenizer.encode(row["text"]) for doc_id, row in mixed.items()
    }


@pytest.mark.parametrize(
    ("stage", "survivors"), [*zip(corpus_pipeline.STAGES, (3, 4, 5, 5, 5))]
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(
    spark, stage, survivors
):
    rows = [
        (None,) * 6,
        (1, "", "", "", 0, ""),
        (2, generate_prose(2, 60_000), None, None, None, "own"),
    ]
    docs = table(
        spark, rows + [(3, generate_prose(3, 50), "en", None, 1, "own")] * 2, SCHEMA
    )
    docs = docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in set(CLASHING) - {"slot"})
    )
    result = stage[1](spark, docs, "unused")
    assert len(result.collect()) == survivors
    assert result.dtypes == docs.dtypes or stage == corpus_pipeline.STAGES[-1]


def test_fully_filtered_corpus_produces_empty_stages(spark, tmp_path):
    assert run(spark, tmp_path, [(None,) * 6]) == [{}] * 5
