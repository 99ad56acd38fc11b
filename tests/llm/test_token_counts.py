import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelfactor.llm import queries
from reelfactor.llm.segments import SegmentCache, read_model
from reelfactor.llm.token_counts import TokenCounter, count_merges, count_tokens
from reelfactor.llm.word_splits import build_split_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    generate_fuzz_texts,
)


def reference_token_counts(tokenizer_json, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {
        ("b", "c"): 0,
        ("a", "b"): 1,
        ("a", "a"): 2,
        ("aa", "a"): 3,
        ("ab", "c"): 4,
    }
    counts = {"": 0, "a": 0, "abc": 1, "aaa": 2, "aaaa": 2, "aaaaa": 3, "abab": 2}
    assert {word: count_merges(list(word), ranks) for word in counts} == counts


@pytest.mark.parametrize("tokenizer", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        generate_prose(1, 20_000),
        "thein" * 20_000,
    ]
    rows = collect_sorted_by_id(count_tokens(documents(spark, texts), tokenizer))
    expected = reference_token_counts(read_model(tokenizer).decode(), texts)
    assert [row["n_tokens"] for row in rows] == expected


def test_unrecognized_config_falls_back_to_unsplit_texts():
    spec = json.loads(read_model("byte_bpe_50k.json"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    texts = generate_fuzz_texts(300)
    assert not build_split_table(spec).any()
    counts = TokenCounter(json.dumps(spec)).count(pa.array(texts))
    assert counts.to_pylist() == reference_token_counts(json.dumps(spec), texts)


def test_rejects_unsupported_model(spark, tmp_path):
    spec = json.loads(read_model(queries.WORD_TOKENIZER))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), str(tmp_path / "random.json"))


def test_cache_eviction_retains_frequent_words_and_preserves_results():
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments)
        return list(map(len, segments))

    split_table = build_split_table(json.loads(read_model(queries.WORD_TOKENIZER)))
    cache = SegmentCache(split_table, compute_lengths, pa.int64(), limit=2000)
    for seed in range(20):
        text = generate_prose(seed, 40) + " common"
        assert sum(cache.results(pa.array([text]))[0].to_pylist()) == len(text)
    assert cache_misses.count(" common") == 1


def test_report_matches_reference_tokenizer(spark, supplied):
    docs = (
        pq.read_table(f"{supplied('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    tokenizer_json = read_model(queries.WORD_TOKENIZER).decode()
    counts = reference_token_counts(tokenizer_json, [doc["text"] for doc in docs])
    rows = collect_sorted_by_id(queries.token_counts(spark, supplied("sf0.01")))
    assert [tuple(row.values()) for row in rows] == [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts, strict=True)
    ]
