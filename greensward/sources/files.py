"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file system path, for metadata operations only. Data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._path.toString()}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def hidden_sibling(self, label: str) -> Location:
        """Return a unique sibling path that Spark ignores when reading the parent directory."""
        qualified_path = self._files.makeQualified(self._path)
        name = f"_{qualified_path.getName()}.{label}-{uuid.uuid4().hex[:8]}"
        return Location(self._spark, qualified_path.getParent().toString()) / name

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Could not move {self.uri} to {target.uri}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or ``[]`` if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer created {self.uri} first")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Overwrite the directory ``path`` with the output of ``write`` and return the path.

    Files are written to a hidden staging directory that is renamed to ``path`` on success, so a
    failed write leaves the previous output intact. Replaced output is kept as a hidden sibling.
    """
    target = Location(spark, path)
    staging_dir = target.hidden_sibling("staged")
    write(staging_dir.uri)
    if target.exists():
        target.move_to(target.hidden_sibling("replaced"))
    staging_dir.move_to(target)
    return str(path)
