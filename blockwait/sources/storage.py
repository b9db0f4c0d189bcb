"""Paths on any Hadoop-compatible file system, for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __repr__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a slow Py4J call per entry.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self} to {target}.")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def draft(self) -> Location:
        """Return a unique staging path in this folder that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    @contextmanager
    def export(self, name: str) -> Iterator[Location]:
        """Yield a staging path and rename it to ``name`` on success. Any existing target moves to ``_superseded``."""
        staging_path = self.draft()
        target = self / name
        backup_dir = self / "_superseded"
        yield staging_path
        if target.exists():
            backup_dir.create_folder()
            target.rename_to(backup_dir / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{name}")
        staging_path.rename_to(target)

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a small JSON file to this folder."""
        staging_path = self.draft()
        stream = self._file_system.create(staging_path._hadoop_path, False)
        try:
            stream.write(f"{json.dumps(value)}\n".encode())
        finally:
            stream.close()
        staging_path.rename_to(self / name)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
