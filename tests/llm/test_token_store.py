import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelfactor.llm import queries
from reelfactor.llm.perfect_hash import SLOT_DTYPE, build_index, probe_index
from reelfactor.llm.segments import read_model
from reelfactor.llm.token_files import library_encoder
from reelfactor.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    generate_fuzz_texts,
    table,
)


def reference_token_ids(texts, tokenizer=queries.WORD_TOKENIZER, end_id=1):
    reference_tokenizer = Tokenizer.from_str(read_model(tokenizer).decode())
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


class CountingFile:
    def __init__(self, data):
        self.data, self.reads = data, []

    def read_at(self, size, offset):
        self.reads.append(size)
        return self.data[offset : offset + size]


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 100, 50_000])
def test_index_is_minimal_perfect_hash_and_rejects_unknown_keys(keys):
    hashes, fingerprints, unknown_fingerprints = np.random.default_rng(keys).integers(
        2**64, size=(3, keys), dtype="u8"
    )
    entries = np.zeros(keys, SLOT_DTYPE)
    entries["fingerprint"], entries["offset"] = fingerprints, np.arange(keys)
    data = build_index(hashes, entries)
    assert len(data) <= 12 + keys * (SLOT_DTYPE.itemsize + 2)

    actual, present = probe_index(pa.BufferReader(data), hashes, fingerprints)
    assert present.all() and (actual == entries).all()
    assert not probe_index(pa.BufferReader(data), hashes, unknown_fingerprints)[1].any()
    counting_file = CountingFile(data)
    probe_index(counting_file, hashes[-1:], fingerprints[-1:])
    assert counting_file.reads == [8, 4, SLOT_DTYPE.itemsize]


@pytest.mark.parametrize(
    ("tokenizer", "end_id", "id_type"),
    [(queries.WORD_TOKENIZER, 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_shards_store_raw_token_ids_in_key_order(
    spark, tmp_path, tokenizer, end_id, id_type
):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(1000), generate_prose(1, 20_000)]
    docs = documents(spark, texts).repartition(3)
    store = write_token_store(
        docs, str(tmp_path), tokenizer, end_id, shards=3, keys_per_part=100
    )
    expected = reference_token_ids(texts, tokenizer, end_id)
    shards = [
        np.fromfile(tmp_path / shard["file"], id_type) for shard in store.files.shards
    ]
    assert len(shards) == 3
    assert np.concatenate(shards).tolist() == [
        token_id for ids in expected for token_id in ids
    ]

    lookup_ids = [5, 900, 5, len(texts) - 1, 10**9, None]
    keys = table(spark, ((key,) for key in lookup_ids), "doc_id int")
    starts = [0, *accumulate(map(len, expected))]
    rows = collect_sorted_by_id(TokenStore(spark, str(tmp_path)).fetch(keys))
    assert [(row["start"], row["ids"]) for row in rows] == [
        (None, None),
        *((starts[key], expected[key]) for key in sorted(lookup_ids[:4])),
        (None, None),
    ]


@pytest.mark.parametrize("tokenizer", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_across_unicode_scripts(tokenizer):
    letters = [letter for letter in map(chr, range(0x1F000)) if letter.isalpha()]
    words = ["".join(letters[start : start + 3]) for start in range(0, len(letters), 2)]
    texts = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    texts.append("ΟΔΟΣ İİ \u1100\u1161\u11a8 \u212bngström")
    encoded = library_encoder(read_model(tokenizer).decode()).concatenated(
        pa.array(texts)
    )
    assert [[*ids, 1] for ids in encoded.to_pylist()] == reference_token_ids(
        texts, tokenizer
    )


def test_stores_all_rows_with_null_and_duplicate_keys(spark, tmp_path):
    rows = [(None, "nameless"), ("a", None), ("a", "twice"), ("a", "twice"), ("b", "")]
    docs = table(spark, rows[::-1], "doc_id string, text string")
    store = write_token_store(docs, str(tmp_path), queries.WORD_TOKENIZER, 1, shards=2)
    fetched = sorted(
        store.fetch(store.keys(), "copy").collect(), key=lambda row: row.start
    )
    assert [row.copy for row in fetched] == [0, 0, 1, 2, 0]
    assert [row.ids for row in fetched] == reference_token_ids(text for _, text in rows)


@pytest.mark.parametrize("hot_id", [None, 250])
def test_hot_key_is_distributed_across_shards(spark, tmp_path, hot_id):
    rows = [(key, generate_prose(key, 5)) for key in range(1, 600, 2)]
    rows += [(hot_id, "always the same")] * 600 + [
        (hot_id, generate_prose(n, 9)) for n in range(300)
    ]
    docs = table(spark, rows).repartition(12)
    store = write_token_store(docs, str(tmp_path), queries.WORD_TOKENIZER, 1, shards=6)
    assert max(shard["documents"] for shard in store.files.shards) < len(rows) / 4

    fetched = sorted(
        store.fetch(store.keys(), "copy").collect(), key=lambda row: row.start
    )
    assert [row.doc_id or 0 for row in fetched] == sorted(key or 0 for key, _ in rows)
    assert [row.copy for row in fetched if row.doc_id == hot_id] == list(range(900))
    assert {row.copy for row in fetched if row.doc_id != hot_id} == {0}
    encoded = reference_token_ids(text for _, text in rows)
    expected = sorted(
        (key or 0, ids) for (key, _), ids in zip(rows, encoded, strict=True)
    )
    assert sorted((row.doc_id or 0, row.ids) for row in fetched) == expected


def test_rejects_reading_incomplete_store_and_overwriting_existing_store(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, []), str(tmp_path), queries.WORD_TOKENIZER, 1
    )
    assert store.keys().count() == 0
    assert store.fetch(documents(spark, ["absent"])).first().ids is None
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), str(tmp_path), queries.WORD_TOKENIZER, 1
        )


def test_report_matches_reference_tokenizer(spark, supplied):
    docs = pq.read_table(f"{supplied('sf0.01')}/documents.parquet").sort_by("doc_id")
    expected = reference_token_ids(docs["text"].to_pylist())
    rows = collect_sorted_by_id(queries.stored_tokens(spark, supplied("sf0.01")))
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected[:-1]))]
    assert [(row["n_tokens"], row["ids_crc32"]) for row in rows] == [
        (len(ids), zlib.crc32(np.array(ids, "<u4"))) for ids in expected
    ]
