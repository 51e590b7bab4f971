"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class StoragePath:
    """A file or directory path, with file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self.spark, f"{self}/{name}")
        # Reuse these handles: resolving them takes several JVM calls, which would dominate the cost of a file move.
        child._filesystem, child._path_class = self._filesystem, self._path_class
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, so that a catalog does not resolve it against its own directory."""
        return StoragePath(
            self.spark, self._filesystem.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._filesystem.isFile(self._path)

    def children(self) -> list[StoragePath]:
        """List entries sorted by name, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def count_matches(self) -> int:
        """Count the files and directories that match this path as a glob pattern."""
        return len(self._filesystem.globStatus(self._path) or ())

    def first_line(self) -> str | None:
        """Return the first line of a plain or compressed text file, or ``None`` if the file is empty."""
        stream = self._filesystem.open(self._path)
        try:
            codecs = self._java(
                "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )(self._filesystem.getConf())
            if (codec := codecs.getCodec(self._path)) is not None:
                stream = codec.createInputStream(stream)
            return self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            ).readLine()
        except Py4JJavaError as error:
            raise OSError(
                f"could not read {self}: {error.java_exception.getMessage()}"
            ) from error
        finally:
            stream.close()

    def create_folder(self) -> StoragePath:
        """Create this directory if it does not already exist."""
        self._filesystem.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty marker file."""
        self._filesystem.createNewFile(self._path)

    def write_line(self, line: str) -> None:
        """Create a single-line file that can be read with :meth:`first_line`."""
        stream = self._filesystem.create(self._path, False)
        try:
            stream.write(line.encode())
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist yet."""
        self._filesystem.mkdirs(target._path.getParent())
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_class(self._text)

    @cached_property
    def _path_class(self) -> JavaClass:
        return self._java("org.apache.hadoop.fs.Path")

    @cached_property
    def _filesystem(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)


class ManagedFolder(StoragePath):
    """A new, uniquely named directory under ``parent``. It holds no unrelated data, so it is safe to delete."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._filesystem.delete(self._path, True)


@contextmanager
def temporary_folder(parent: StoragePath, prefix: str) -> Iterator[StoragePath]:
    """Yield a unique temporary directory path under ``parent`` and delete the directory on exit."""
    temp_dir = ManagedFolder(parent, prefix)
    try:
        yield temp_dir
    finally:
        temp_dir.remove()
