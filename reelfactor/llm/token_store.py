"""Token ids stored as raw binary shards, with constant-time lookup by document key.

A store is a folder containing:

- ``shards/*.bin``: raw little-endian unsigned token ids, which a training job can memory-map.
- ``index/*.mph``: the partitions of a minimal perfect hash index from keys to shard locations.
- ``catalogue``: a Parquet table of the stored keys.
- ``manifest.json``: the token id dtype and the ordered lists of shards and index partitions. It is
  written last, and any files it does not list are ignored.
"""

from __future__ import annotations

import json

import tokenizers
from pyspark.sql import DataFrame, SparkSession

from reelfactor.functions import named_columns
from reelfactor.llm.columns import sanitize_text
from reelfactor.llm.segments import read_model
from reelfactor.llm.token_files import TokenFiles, library_encoder
from reelfactor.llm.workers import cache_per_worker
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import scratch_dir
from reelfactor.sources.folders import Folder
from reelfactor.tasks import deal_out, parallelism

KEYS_PER_PART = 2**19
_MIN_KEYS_PER_PART = 2**8
_MANIFEST = "manifest.json"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each full ``text``, append ``eos_id``, and write the ids ordered by ``doc_id``.

    ``tokenizer_path`` points to a tokenizers library JSON file; no special tokens are added. Null
    and empty texts are stored as just ``eos_id``. Every row is stored, with null ``doc_id`` values
    first. Rows with the same ``doc_id`` are ordered by text size, then text hash, and numbered from
    0 in ``copy``. A heavily duplicated ``doc_id`` can span several shards. Other columns are
    ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    if _MANIFEST in Folder(spark, folder):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer_json = read_model(tokenizer_path).decode()
    max_token_id = max(
        eos_id, *tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    if eos_id < 0 or max_token_id >= 2**31:
        raise ValueError("ids must lie between 0 and 2**31 - 1")
    files = TokenFiles(folder, "<u2" if max_token_id < 2**16 else "<u4")
    get_encoder = cache_per_worker(spark, library_encoder, tokenizer_json)

    key_type = docs.select("doc_id").dtypes[0][1]
    entry_schema = (
        f"doc_id {key_type}, shard int, file string, offset long, n_tokens long"
    )
    entries = _partition_into_shards(docs, shards or parallelism(spark)).mapInArrow(
        lambda batches: files.write_shard(batches, get_encoder(), eos_id), entry_schema
    )
    entries = _read_back_parquet(entries, scratch_dir(spark, "entries"))
    aggregates = named_columns(documents="count(*)", n_tokens="sum(n_tokens)")
    shard_stats = sorted(entries.groupBy("shard", "file").agg(*aggregates).collect())
    catalogue = _read_back_parquet(_with_copy_numbers(entries), f"{folder}/catalogue")

    num_keys = sum(shard.documents for shard in shard_stats)
    num_partitions = max(
        num_keys // keys_per_part + 1,
        min(num_keys // _MIN_KEYS_PER_PART, parallelism(spark)),
    )
    index_files = dict(
        _partition_index_keys(catalogue.drop("file"), num_partitions)
        .groupBy("part")
        .applyInArrow(
            lambda rows: files.write_index_part(rows), "part int, file string"
        )
        .collect()
    )
    manifest = {
        "key_type": key_type,
        "id_type": files.id_type,
        "shards": [shard.asDict() for shard in shard_stats],
        "index": [index_files.get(part) for part in range(num_partitions)],
    }
    Folder(spark, folder).create(_MANIFEST, json.dumps(manifest))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a complete store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str):
        if _MANIFEST not in Folder(spark, folder):
            raise FileNotFoundError(f"{folder} holds no complete token store")
        manifest = json.loads(Folder(spark, folder).read(_MANIFEST))
        self._spark = spark
        self._key_type = manifest.pop("key_type")
        self.files = TokenFiles(folder, **manifest)

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        reader = self._spark.read.schema(f"doc_id {self._key_type}, copy int")
        return reader.parquet(f"{self.files.folder}/catalogue")

    def fetch(self, keys: DataFrame, copy: str = "0") -> DataFrame:
        """Return ``doc_id``, ``copy``, ``start`` and the token ``ids`` for each row of ``keys``.

        ``copy`` is a SQL expression, and ``start`` is the document's token offset across all shards.
        ``start`` and ``ids`` are null for missing keys. Only the index and the shards are read, and
        duplicate keys are looked up once.
        """
        key_counts = keys.groupBy(
            *named_columns(
                doc_id=f"try_cast(doc_id AS {self._key_type})", copy=f"int({copy})"
            )
        ).agg(*named_columns(times="int(count(*))"))
        key_schema = f"doc_id {self._key_type}, copy int, times int"
        location_schema = (
            f"{key_schema}, shard int, offset long, n_tokens long, task int"
        )
        return (
            _partition_index_keys(key_counts, len(self.files.index))
            .sortWithinPartitions("part")
            .mapInArrow(self.files.locate, location_schema)
            .transform(deal_out, "task", max(len(self.files.shards), 1))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(self.files.read, f"{key_schema}, start long, ids array<int>")
            .selectExpr("*", "explode(sequence(1, times)) AS time")
            .drop("times", "time")
        )


def _partition_into_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text``. Even identical rows may span partitions."""
    df = docs.select("doc_id", *named_columns(text=sanitize_text("text"))).select(
        "*",
        *named_columns(
            size="octet_length(text)",
            hash="xxhash64(text)",
            origin="spark_partition_id()",
        ),
    )
    sort_keys = "doc_id", "size", "hash"
    partitioned = df.repartitionByRange(shards, *sort_keys, "origin")
    return partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def _with_copy_numbers(entries: DataFrame) -> DataFrame:
    """Add ``copy``: the row index per ``doc_id`` and shard, plus its count in earlier shards."""
    running_total_expr = "sum(count) OVER (PARTITION BY doc_id ORDER BY shard)"
    # Only a shard's first doc_id can appear in earlier shards, so there is at most one row per shard.
    copy_offsets = (
        entries.groupBy("doc_id", "shard")
        .count()
        .selectExpr(
            "shard", "doc_id AS first_id", f"{running_total_expr} - count AS earlier"
        )
        .filter("earlier > 0")
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY doc_id, shard ORDER BY offset) - 1"
    )
    copy_expr = f"int({row_index_expr} + if(doc_id <=> first_id, coalesce(earlier, 0), 0)) AS copy"
    return (
        Lookup.of(copy_offsets, "shard")
        .join(entries, "left")
        .selectExpr(*entries.columns, copy_expr)
    )


def _read_back_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _partition_index_keys(keys: DataFrame, num_partitions: int) -> DataFrame:
    hashed = keys.selectExpr(
        "*",
        "xxhash64(1, doc_id IS NULL, doc_id, copy) AS place",
        "xxhash64(2, doc_id IS NULL, doc_id, copy) AS fingerprint",
    )
    return deal_out(
        hashed.selectExpr("*", f"int(pmod(place, {num_partitions})) AS part"),
        "part",
        num_partitions,
    )
