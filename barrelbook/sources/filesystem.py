"""Directory and small-file operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._spark = spark
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subdir))
        )

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._entry(name))

    def make_scratch_folder(self) -> str:
        """Create a scratch subdirectory that is deleted on application exit, and return its path."""
        name = f"scratch-{uuid.uuid4().hex}"
        self.make_folder(name)
        self._fs.deleteOnExit(self._entry(name))
        return self.child(name)

    @contextmanager
    def temporary_folder(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        folder = Folder(self._spark, self.make_scratch_folder())
        try:
            yield folder
        finally:
            self._fs.delete(self._hadoop_path(folder.path), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.child(new_name))
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"Could not rename {self.child(name)} to {self.child(new_name)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the destination exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
