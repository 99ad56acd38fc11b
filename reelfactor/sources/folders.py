"""Access to small metadata files through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

_FINGERPRINT_BYTES = 2**15


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def fingerprint(self, name: str) -> str:
        """Return a Parquet file's size and a checksum of its tail, where the footer is stored."""
        path = self._path(self._root, name)
        size = self._files.getFileStatus(path).getLen()
        stream = self._files.open(path)
        try:
            stream.seek(max(size - _FINGERPRINT_BYTES, 0))
            return f"{size}-{zlib.crc32(stream.readAllBytes()):08x}"
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        if name in self:
            raise FileExistsError(f"{self._root}/{name}")
        temp_path = self._path(self._root, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self._root}/{name}")
