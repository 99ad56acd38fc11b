"""Encoding and decoding for SentencePiece BPE models, matching the reference library exactly."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelfactor.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    python_values,
    text_bytes,
)
from reelfactor.llm.columns import quote_identifier, sanitize_text
from reelfactor.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from reelfactor.llm.prefix_table import PrefixTable
from reelfactor.llm.segments import SEGMENT_CHUNK_SIZE, SegmentCache, read_model
from reelfactor.llm.workers import apply_in_chunks, cache_per_worker

_DECODE_CHUNK_SIZE = 2**19
# Decoding with "surrogateescape" emits one of these surrogates for each invalid UTF-8 byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of each full text, using the model file at the path ``model``.

    No BOS or EOS ids are added, and null or empty texts produce an empty list. Rows are encoded
    independently without a shuffle, so duplicate rows and nulls in other columns are allowed.
    Runtime is linear in text length, regardless of word length. An existing ``ids`` column is
    replaced, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, PieceModel.parse(read_model(model))
    )
    ids = apply_in_chunks(
        lambda texts: get_encoder().encode(texts),
        sanitize_text(text_col),
        "array<int>",
        SEGMENT_CHUNK_SIZE,
    )
    return docs.withColumn("ids", ids)


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from each list of ids.

    A null or empty list decodes to an empty string. Null or out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte as U+FFFD. An existing ``decoded`` column is
    replaced.
    """
    get_decoder = cache_per_worker(
        docs.sparkSession, PieceDecoder, PieceModel.parse(read_model(model))
    )
    ids_expr = f"coalesce(try_cast({quote_identifier(ids_col)} AS array<int>), array())"
    texts = apply_in_chunks(
        lambda batch: get_decoder().decode(batch),
        ids_expr,
        "string",
        _DECODE_CHUNK_SIZE,
    )
    return docs.withColumn("decoded", texts)


class PieceEncoder:
    def __init__(self, model: PieceModel):
        piece_ids = model.ids(NORMAL)
        byte_ids = model.ids(BYTE)
        self._prefix = " " * model.adds_space
        self._ids = piece_ids
        self._byte_ids = [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)]
        self._table = PrefixTable(
            {piece: -model.scores[piece_id] for piece, piece_id in piece_ids.items()}
        )
        # Two characters can share a token only if their boundary bytes are adjacent in some piece.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in piece_ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        self._cache = SegmentCache(
            can_split, self._encode_segments, pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        return self._cache.concatenated(
            pc.binary_join_element_wise(prefixes, texts, "")
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = []
        for segment in segments:
            ids = []
            for piece in self._table.split(segment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            encoded.append(ids)
        return encoded


class PieceDecoder:
    def __init__(self, model: PieceModel):
        types = np.array(model.types)
        self._unknown = model.types.index(UNKNOWN)
        self._surfaces = pa.array(map(model.surface, range(len(types))), pa.binary())
        self._is_silent = types == CONTROL
        has_leading_space = np.array([piece.startswith(" ") for piece in model.pieces])
        self._has_added_space = has_leading_space & (types == NORMAL) & model.adds_space

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_control = self._is_silent[ids]
        content_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_ids = np.append(ids, self._unknown)[
            content_indices[np.searchsorted(content_indices, offsets[:-1])]
        ]
        prefix_lengths = self._has_added_space[first_ids].tolist()

        # Split at control pieces, since a multi-byte character cannot span one.
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        data, byte_offsets = text_bytes(self._surfaces.take(ids))
        parts = list(
            map(
                _decode_utf8,
                python_values(binary_array(data, byte_offsets[split_points])),
            )
        )
        bounds = pairwise(np.searchsorted(split_points, offsets).tolist())
        texts = (
            "".join(parts[start:stop])[skip:]
            for (start, stop), skip in zip(bounds, prefix_lengths, strict=True)
        )
        return pa.array(texts, pa.string())


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
