"""Parse and serialize WARC records (ISO 28500), uncompressed or gzipped per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_VERSION = re.compile(rb"WARC/[0-9]+\.[0-9]+\r\n")
_PLAIN_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 2**22
_STEP_BYTES = 2**13
_READ_AHEAD = 2**20


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete, valid record."""


class Record(NamedTuple):
    """A parsed record. Header names in ``fields`` are lowercase; ``end`` is the next record's offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    fields: dict[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class Split:
    """A byte range of an archive. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._own = file.read_at(stop - start + len(_PLAIN_MAGIC), start)
        self._ahead = start, b""

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (start, end) offsets of all parseable records, including those nested in others."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self._own):
            offset = self._start + match.start()
            if offset < self._stop:
                try:
                    yield offset, self.record(offset, with_block=False).end
                except CorruptRecordError:
                    continue

    def record(self, offset: int, with_block: bool = True) -> Record:
        return (self._gzip_record if self._is_gzip else self._plain_record)(
            offset, with_block
        )

    def _plain_record(self, offset: int, with_block: bool) -> Record:
        size = _STEP_BYTES
        while (header := _parse_header(self._read(offset, size))) is None:
            if offset + size >= self._size:
                raise CorruptRecordError("the file ends inside the header")
            size *= 4
        fields, start, stop = header
        if self._read(offset + stop, len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptRecordError("the record does not end where its length says")
        block = self._read(offset + start, stop - start) if with_block else b""
        return Record(fields, block, offset + stop + len(_BLANK_LINE))

    def _gzip_record(self, offset: int, with_block: bool) -> Record:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks, header, decompressed_size = [], None, 0
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            if not compressed:
                raise CorruptRecordError("the file ends inside the gzip member")
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptRecordError("the gzip member is corrupt") from error
            offset = offset + len(compressed)
            decompressed_size = decompressed_size + len(chunk)
            if with_block or header is None:
                chunks.append(chunk)
            header = header or _parse_header(b"".join(chunks))
        if header is None or header[2] + len(_BLANK_LINE) != decompressed_size:
            raise CorruptRecordError("the gzip member is not exactly one record")
        fields, start, stop = header
        block = b"".join(chunks)[start:stop] if with_block else b""
        return Record(fields, block, offset - len(decompressor.unused_data))

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        for buffer_start, buffer in ((self._start, self._own), self._ahead):
            if buffer_start <= offset and offset + size <= buffer_start + len(buffer):
                return buffer[offset - buffer_start : offset - buffer_start + size]
        self._ahead = offset, self._file.read_at(max(size, _READ_AHEAD), offset)
        return self._ahead[1][:size]


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return (fields, block start, block end), or None if more bytes are needed."""
    version = _VERSION.match(data)
    if version is None and len(data) > len(b"WARC/10.10\r\n"):
        raise CorruptRecordError("no record starts here")
    header_end = data.find(_BLANK_LINE)
    if version is None or header_end < 0:
        if len(data) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("the header has no end")
        return None
    text = data[version.end() : header_end].decode(errors="replace")
    unfolded = text.replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptRecordError("the header gives no length")
    block_start = header_end + len(_BLANK_LINE)
    return fields, block_start, block_start + int(length)
