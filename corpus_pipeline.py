"""Build a cleaned, deduplicated, redacted, balanced and tokenized corpus from raw documents.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Texts are never
truncated, all columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfactor.llm.credentials import redact_secrets
from reelfactor.llm.mixing import compute_balanced_weights, mix_sources
from reelfactor.llm.near_duplicates import drop_near_duplicates
from reelfactor.llm.pieces import encode_pieces
from reelfactor.llm.quality import filter_by_quality
from reelfactor.llm.queries import PIECE_MODEL, read_documents
from reelfactor.scratch import scratch_dir


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Identical rows are reduced to one. Rows with a null id or no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets and their associated credentials with a placeholder.

    All rows are preserved, including duplicates. Null and empty texts are unchanged.
    """
    return redact_secrets(docs)


def balance(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources as evenly as their sizes allow, downsampling the large ones.

    Null sources form a single group, and null and empty texts count as one character. Duplicate
    rows are counted individually.
    """
    return mix_sources(docs, compute_balanced_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ``ids`` and token count, ``n_tokens``.

    All rows are preserved, and null and empty texts produce no tokens. Existing ``ids`` and
    ``n_tokens`` columns are overwritten.
    """
    encoded_df = encode_pieces(docs, PIECE_MODEL).drop("text", "n_tokens")
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", balance),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, and return the last one's table.

    Each stage is written as Parquet under ``folder``, by default a new one in the session's
    checkpoint folder, and read again. The files of the mixing stage hold the mix in name order.
    """
    output_dir = output_dir or scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
