"""Folder operations for any Hadoop-compatible file system.

Deletion is restricted to paths created by the current application run, so a path supplied through
arguments, configuration or data can never cause a job to delete anything else.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_paths_created_this_run: set[str] = set()


def escape_glob(text: str) -> str:
    """Escape characters that Spark would interpret as glob syntax in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", text)


@dataclass(frozen=True)
class Folder:
    """A folder on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is not a folder."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def file_sizes(self, suffix: str) -> list[int]:
        """Return the size in bytes of each file whose name ends with ``suffix``."""
        return [
            entry.getLen()
            for entry in self._entries()
            if entry.getPath().getName().endswith(suffix)
        ]

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob pattern."""
        fs, path = self._resolve()
        return sum(
            fs.getContentSummary(entry.getPath()).getLength()
            for entry in fs.globStatus(path) or []
        )

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        fs, path = (self / name)._resolve()
        fs.createNewFile(path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this folder or file to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def claim(self) -> "Folder":
        """Register the folder as owned by the current run. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        _paths_created_this_run.add(self.full_path)
        return self

    def remove_if_own(self) -> bool:
        """Delete the folder if the current run owns it or its parent. Return whether it was deleted."""
        full_path = self.full_path
        if _paths_created_this_run.isdisjoint(
            [full_path, full_path.rpartition("/")[0]]
        ):
            return False
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
        _paths_created_this_run.discard(full_path)
        return True

    def create_temporary(self) -> Callable[[], bool]:
        """Create the folder, which must not already exist, and return a cleanup callback.

        If the callback is never called, the folder is deleted on application exit.
        """
        fs, path = self.claim()._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return self.remove_if_own

    def _entries(self) -> list[JavaObject]:
        fs, path = self._resolve()
        return list(fs.listStatus(path)) if fs.isDirectory(path) else []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
