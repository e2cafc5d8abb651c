"""File system helpers built on the Hadoop FileSystem API, so that any Hadoop-compatible storage works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._store.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, which resolves to the same location in any session."""
        return self._store.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, for use by non-Hadoop libraries."""
        return self._store.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._path(folder))
        )

    def remove(self, folder: str) -> None:
        """Delete `folder` recursively."""
        self._store.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by renaming a temporary file. Raise `FileExistsError` if `path` exists."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)
