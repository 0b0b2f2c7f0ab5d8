"""A minimal Hadoop FileSystem wrapper for publishing results on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"


class Location:
    """A file or directory path. Its string form is a fully qualified URI that resolves identically on every node."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_vacant(self) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return (
            not self.exists()
            or not self._system.listStatusIterator(self._path).hasNext()
        )

    def count_files(self, pattern: str) -> int:
        """Count the entries matching a glob pattern in this directory and its immediate subdirectories."""
        return sum(
            len(self._system.globStatus((self / f"{prefix}{pattern}")._path) or ())
            for prefix in ("", "*/")
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern under this directory."""
        matches = self._system.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Concatenate the paths in the JVM, so that a long listing takes one Py4J call instead of several per file.
        jvm = self._spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        ).mkString("\n")
        return sorted(path.removeprefix(f"{self}/") for path in paths.split("\n"))

    def make_folder(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, creating its parent directories. The target must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new staging subdirectory that readers ignore. Delete it and any remaining contents on exit."""
        staging_dir = (self / f"{STAGING_PREFIX}{uuid.uuid4().hex}").make_folder()
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)
