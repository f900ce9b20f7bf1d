"""Basic file operations on any Spark-supported file system (HDFS, object stores, local)."""

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._to_path(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self.url: str = self._path.toString()

    def for_executors(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path for accessing this directory from executors."""
        return fs.FileSystem.from_uri(
            self._path.toUri().toASCIIString().replace("s3a:", "s3:", 1)
        )

    def has(self, relative_path: str) -> bool:
        """Return True if a file or subdirectory exists at ``relative_path``."""
        return self._files.exists(self._to_path(self._path, relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.has(relative_path):
            return []
        entries = self._files.listStatus(self._to_path(self._path, relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self._path, relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._to_path(self._path, relative_path)
        temp_path = self._to_path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(relative_path) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.url}/{relative_path} was written by someone else"
            )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._to_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()

    @contextlib.contextmanager
    def short_lived(self, prefix: str) -> Iterator[str]:
        """Like ``make_temporary``, but delete the subdirectory when the context exits."""
        temp_dir = self.make_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._to_path(temp_dir), True)
