"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, with file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def same_as(self, other: Location) -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        self_path, other_path = (
            location._file_system.makeQualified(location._hadoop_path)
            for location in (self, other)
        )
        return self_path.equals(other_path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def write_text(self, text: str = "") -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


class OwnedFolder(Location):
    """A new, uniquely named folder that only its creator can delete. Other locations do not support deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
