"""Parser for SentencePiece BPE model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5
_MERGE_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and types indexed by piece id, with whitespace markers replaced by spaces."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a model, rejecting it if BPE merges alone would not match SentencePiece output."""
        fields = list(_fields(data))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        types = [piece.get(_TYPE, NORMAL) for piece in pieces]
        if trainer.get(_MODEL_TYPE) != _MERGE_TYPE or not trainer.get(_BYTE_FALLBACK):
            raise ValueError("the model must be of the merge type, with byte fallback")
        if not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(types):
            raise ValueError("the model must have no user-defined or unused pieces")
        if (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIMS_SPACES, True)
            or not normalizer.get(_ESCAPES_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError("the model must leave characters and spaces as they are")
        return cls(
            [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            types,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.types[piece_id] == piece_type
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.types[piece_id]
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {NORMAL: piece, UNKNOWN: self.unknown_surface, CONTROL: ""}[
            piece_type
        ].encode()


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the file is not a SentencePiece model")
