"""Directory operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ReadOnlyFolder:
    """A read-only handle to a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __truediv__(self, name: str) -> ReadOnlyFolder:
        return ReadOnlyFolder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, which all readers and the catalog resolve to the same location."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(ReadOnlyFolder):
    """A uniquely named directory for a single write. Only these directories are ever moved or deleted."""

    def __init__(self, parent: ReadOnlyFolder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def publish(self, target: ReadOnlyFolder, within: str | None = None) -> None:
        """Rename this directory, or its subdirectory `within`, to `target`."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(
            (self / within if within else self)._path, target._path
        ):
            raise OSError(
                f"Could not publish {target.path}. Is another job writing this table?"
            )

    def discard(self) -> None:
        self._system.delete(self._path, True)
