"""Reports that apply each operator to a whole table: ``documents.parquet`` or ``pages.parquet``."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions import named_columns
from reelfactor.llm.arrays import lengths_to_offsets
from reelfactor.llm.credentials import RULES, find_secrets
from reelfactor.llm.fingerprints import Fingerprinter
from reelfactor.llm.html_templates import extract_main_text
from reelfactor.llm.mixing import compute_balanced_weights, schedule_sources
from reelfactor.llm.near_duplicates import duplicate_groups
from reelfactor.llm.pieces import decode_pieces, encode_pieces
from reelfactor.llm.quality import judge_quality
from reelfactor.llm.token_counts import count_tokens
from reelfactor.llm.token_store import write_token_store
from reelfactor.llm.warc_reader import read_warc, with_originals
from reelfactor.llm.warc_writer import PAGE_ID_FIELD, write_warc
from reelfactor.llm.workers import apply_in_chunks
from reelfactor.scratch import materialize, scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, removed line counts and quality verdict."""
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "verdict",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and report counts and checksums."""
    folder = folder or scratch_dir(spark, "tokens")
    store = write_token_store(
        read_documents(spark, data_dir), folder, tokenizer, END_ID
    )
    return store.fetch(store.keys(), copy="copy").select(
        "doc_id",
        "start",
        *named_columns(n_tokens="bigint(size(ids))"),
        apply_in_chunks(_crc32, "ids", "bigint").alias("ids_crc32"),
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, shingle_words: int = Fingerprinter.shingle_words
) -> DataFrame:
    """Compute each document's fingerprint, which can be stored for later comparisons."""
    fingerprinter = Fingerprinter(shingle_words=shingle_words)
    return fingerprinter.add(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents into a data mix, weighting sources as evenly as their sizes allow."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return schedule_sources(docs, compute_balanced_weights(docs)).selectExpr(
        "doc_id",
        "source",
        "target_share",
        "size",
        "block",
        "offset",
        "release",
        "deadline",
        "slot",
        "selected",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_documents(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as "kind:start:end" spans.

    Also includes per-kind counts and a digest of the high-confidence matches.
    """

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.`end`)), ',')"

    strong_kinds = [rule.kind for rule in RULES if rule.strong]
    strong_spans = (
        f"filter(secrets, s -> s.kind IN ({', '.join(map(repr, strong_kinds))}))"
    )
    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({format_spans(strong_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode each document, and report digests of its ids and of the decoded text."""
    encoded = encode_pieces(read_documents(spark, data_dir), model).select(
        "doc_id", "ids"
    )
    return decode_pieces(encoded, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and report each record with revisits resolved."""
    archives = write_warc(
        read_pages(spark, data_dir), folder or scratch_dir(spark, "warc")
    )
    page_id_expr = f"bigint(fields['{PAGE_ID_FIELD.lower()}'])"
    raise_error_expr = "raise_error(concat(path, ' at ', offset, ': ', error))"
    records = read_warc(archives).selectExpr(
        f"if(error IS NULL, {page_id_expr}, {raise_error_expr}) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_id",
        "record_type",
        "refers_to",
    )
    resolved = with_originals(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        *(
            f"if(record_type = 'revisit', original.{name}, {name}) AS {name}"
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, data_dir)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept.

    Uses an 80% Jaccard similarity threshold, over word bigrams by default.
    """
    return duplicate_groups(read_documents(spark, data_dir), shingle_words)


def _crc32(lists: pa.ListArray) -> pa.Array:
    """Compute the CRC-32 of each list, serialized as little-endian unsigned 32-bit integers."""
    ids = lists.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_offsets(lists.value_lengths().to_numpy()).tolist())
    return pa.array([zlib.crc32(ids[start:stop]) for start, stop in bounds], pa.int64())
