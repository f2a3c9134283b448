"""Lightweight metadata operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves consistently on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        temp_path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
