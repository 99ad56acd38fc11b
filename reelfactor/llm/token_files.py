"""Executor-side I/O for a token store: reading and writing shards and index partitions."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext

from reelfactor.llm.arrays import list_array, lengths_to_offsets, chunk_ranges
from reelfactor.llm.files import attempt_file_name, create_file, open_file, read_ranges
from reelfactor.llm.perfect_hash import SLOT_DTYPE, build_index, probe_index
from reelfactor.llm.segments import SEGMENT_CHUNK_SIZE, SegmentCache
from reelfactor.llm.word_splits import PlainWordPreprocessor, build_split_table
from reelfactor.llm.workers import chunk_slices

Batches = Iterator[pa.RecordBatch]

_READ_CHUNK_SIZE = 2**21


def library_encoder(description: str) -> SegmentCache:
    """Build a caching encoder that calls the tokenizers library once per distinct word."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(description)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    spec = json.loads(description)
    preprocess_word = PlainWordPreprocessor(spec, tokenizer).of
    tokenize = tokenizer.model.tokenize

    def encode(segments: list[str]) -> list[list[int]]:
        words = list(map(preprocess_word, segments))
        fallback = [
            segment for segment, word in zip(segments, words, strict=True) if not word
        ]
        encoded = iter(tokenizer.encode_batch_fast(fallback, add_special_tokens=False))
        return [
            [token.id for token in tokenize(w)] if w else next(encoded).ids
            for w in words
        ]

    return SegmentCache(build_split_table(spec), encode, pa.list_(pa.int32()))


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the files of a token store.

    ``shards`` lists each shard's id, file and size. Empty partitions in ``index`` are None.
    """

    folder: str
    id_type: str
    shards: list[dict] = field(default_factory=list)
    index: list[str | None] = field(default_factory=list)

    def write_shard(
        self, batches: Batches, encoder: SegmentCache, eos_id: int
    ) -> Batches:
        """Write one task's documents to a shard and yield their catalogue entries."""
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"shards/{attempt_file_name('tokens', '.bin')}"
        tokens_written = 0
        with create_file(f"{self.folder}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                for row_slice in chunk_slices(batch["text"], SEGMENT_CHUNK_SIZE):
                    rows = batch[row_slice]
                    encoded = encoder.concatenated(rows["text"])
                    ids = encoded.values.to_numpy().astype(self.id_type)
                    file.write(np.insert(ids, encoded.offsets.to_numpy()[1:], eos_id))
                    offsets = tokens_written + lengths_to_offsets(
                        encoded.value_lengths().to_numpy() + 1
                    )
                    tokens_written = offsets[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "shard": np.full(
                                len(rows), TaskContext.get().partitionId(), np.int32
                            ),
                            "file": pa.repeat(file_name, len(rows)),
                            "offset": offsets[:-1],
                            "n_tokens": np.diff(offsets),
                        }
                    )

    def write_index_part(self, rows: pa.Table) -> pa.Table:
        entries = np.empty(len(rows), SLOT_DTYPE)
        for name in SLOT_DTYPE.names:
            entries[name] = rows[name].to_numpy()
        name = f"index/{attempt_file_name('keys', '.mph')}"
        with create_file(f"{self.folder}/{name}") as file:
            file.write(build_index(_as_uint64(rows["place"]), entries))
        return pa.table({"part": rows["part"][:1], "file": [name]})

    def locate(self, batches: Batches) -> Batches:
        """Look up each key's index into ``shards`` (-1 if missing), offset and token count."""
        shard_ids = np.array([shard["shard"] for shard in self.shards])
        for part, rows in _split_by_key(batches, "part"):
            key_hashes = _as_uint64(rows["place"])
            fingerprints = _as_uint64(rows["fingerprint"])
            entries = np.zeros(len(rows), SLOT_DTYPE)
            found = np.zeros(len(rows), bool)
            if self.index[part]:
                with open_file(f"{self.folder}/{self.index[part]}") as file:
                    entries, found = probe_index(file, key_hashes, fingerprints)
            shard_indices = np.searchsorted(shard_ids, entries["shard"]).astype(
                np.int32
            )
            yield _with_keys(
                rows,
                shard=np.where(found, shard_indices, -1),
                offset=entries["offset"].astype(np.int64),
                n_tokens=entries["n_tokens"].astype(np.int64),
                # Route missing keys by the entry they hashed to, which avoids skew.
                task=shard_indices,
            )

    def read(self, batches: Batches) -> Batches:
        shard_starts = lengths_to_offsets([shard["n_tokens"] for shard in self.shards])
        itemsize = np.dtype(self.id_type).itemsize
        for shard, rows in _split_by_key(batches, "shard"):
            if shard < 0:
                null_ids = pa.nulls(len(rows), pa.list_(pa.int32()))
                yield _with_keys(
                    rows, start=pa.nulls(len(rows), pa.int64()), ids=null_ids
                )
                continue
            with open_file(f"{self.folder}/{self.shards[shard]['file']}") as file:
                for start, stop in chunk_ranges(
                    lengths_to_offsets(rows["n_tokens"].to_numpy()), _READ_CHUNK_SIZE
                ):
                    chunk = rows[start:stop]
                    offsets, lengths = (
                        chunk["offset"].to_numpy(),
                        chunk["n_tokens"].to_numpy(),
                    )
                    parts = read_ranges(
                        file, *(itemsize * np.array([offsets, lengths])).tolist()
                    )
                    ids = np.frombuffer(
                        b"".join(data for _, data in sorted(parts)), self.id_type
                    )
                    ids = list_array(ids.astype(np.int32), lengths_to_offsets(lengths))
                    yield _with_keys(
                        chunk, start=shard_starts[shard] + offsets, ids=ids
                    )


def _split_by_key(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever the value of ``column`` changes."""
    for batch in batches:
        runs = np.unique(
            batch[column].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(*runs, strict=True):
            yield int(value), batch.slice(start, count)


def _with_keys(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: rows[name] for name in ("doc_id", "copy", "times")} | columns
    )


def _as_uint64(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)
