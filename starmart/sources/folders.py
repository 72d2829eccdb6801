"""Directory operations on Hadoop-compatible file systems."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, with a fully qualified ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._handle_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._handle_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    @classmethod
    def inside(cls, parent: Folder, name: str) -> Self:
        """Return a reference to a child of ``parent`` without calling into the JVM."""
        child = cls.__new__(cls)
        child.spark, child._handle_of, child._files = (
            parent.spark,
            parent._handle_of,
            parent._files,
        )
        child.path = f"{parent.path.removesuffix('/')}/{name}"
        return child

    def __truediv__(self, name: str) -> Folder:
        return Folder.inside(self, name)

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def create(self) -> Folder:
        if not self.exists():
            self._files.mkdirs(self._handle)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._handle)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        entries = self._glob(pattern)
        depth = pattern.count("/") + 1
        paths = (entries[index].getPath().toString() for index in range(len(entries)))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        with closing(self._files.create((self / name)._handle, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: Folder) -> None:
        """Rename the directory. The target must not already exist."""
        Folder(self.spark, target._handle.getParent().toString()).create()
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @cached_property
    def _handle(self):
        return self._handle_of(self.path)

    def _glob(self, pattern: str):
        return self._files.globStatus((self / pattern)._handle) or []


class ManagedFolder(Folder):
    """A directory created by the current run. The library deletes only managed directories."""

    def remove(self) -> None:
        self._files.delete(self._handle, True)


class TemporaryFolder(ManagedFolder):
    """A uniquely named temporary directory under ``parent``.

    It is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starmart-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._handle)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self.remove()
