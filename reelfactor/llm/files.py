"""Executor-side binary file I/O for local disk, HDFS and object stores."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_MAX_GAP_BYTES = 2**14
_MAX_READ_BYTES = 2**23


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^file:(//)?", "", uri)
    if re.match("[a-z][a-z0-9+.-]*://", path):
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def attempt_file_name(prefix: str, suffix: str) -> str:
    """Generate a file name unique to this task attempt.

    A file is committed only when the task's result references it, so orphaned files from a lost
    executor are never read.
    """
    return f"{prefix}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"


def read_ranges(
    file: pa.NativeFile, offsets: Sequence[int], lengths: Sequence[int]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(index, bytes)`` per range in file order, coalescing nearby ranges into one read."""
    pending = sorted(range(len(offsets)), key=offsets.__getitem__, reverse=True)
    while pending:
        batch = [pending.pop()]
        start = offsets[batch[0]]
        end = start + lengths[batch[0]]
        while (
            pending
            and offsets[pending[-1]] - end <= _MAX_GAP_BYTES
            and end - start < _MAX_READ_BYTES
        ):
            batch.append(pending.pop())
            end = max(end, offsets[batch[-1]] + lengths[batch[-1]])
        data = file.read_at(end - start, start)
        if len(data) != end - start:
            raise EOFError(f"the file ends before byte {end}")
        for index in batch:
            yield index, data[
                offsets[index] - start : offsets[index] - start + lengths[index]
            ]
