"""Marker files and working directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    """A file's modification time in milliseconds and size in bytes."""

    modified: int
    length: int


class Folder:
    """File system operations on paths relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        base_path = self._hadoop_path(path)
        self._fs = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(base_path).toString()
        self.path: str = self._fs.makeQualified(base_path).toUri().getPath()

    def has(self, name: str = ".") -> bool:
        """Return whether ``name`` (by default, the base directory) exists."""
        return self._fs.exists(self._resolve(name))

    def make(self, name: str = ".") -> None:
        """Create the directory ``name`` (by default, the base directory) if it does not exist."""
        self._fs.mkdirs(self._resolve(name))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.create(self._resolve(name)).close()

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob ``pattern``."""
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        ]

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique subdirectory path, which is deleted on success and kept on failure."""
        name = f"{parent}/{uuid.uuid4().hex}"
        yield name
        self._fs.delete(self._resolve(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a marker file."""
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri}")

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file to another directory on the same file system, without overwriting."""
        destination = target._resolve(new_name)
        self._fs.mkdirs(destination.getParent())
        if target.has(new_name) or not self._fs.rename(
            self._resolve(name), destination
        ):
            raise OSError(f"cannot move {name} from {self.uri} to {target.uri}")

    def stamp(self, name: str) -> FileMetadata | None:
        """Return a file's metadata, or None if it does not exist."""
        if not self.has(name):
            return None
        status = self._fs.getFileStatus(self._resolve(name))
        return FileMetadata(status.getModificationTime(), status.getLen())

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._resolve(name)).getLength()
            if self.has(name)
            else 0
        )

    def counter(self, name: str) -> "Counter":
        """Return a counter persisted in this directory."""
        return Counter(self, f"_{name}-")

    def _resolve(self, name: str):
        return self._hadoop_path(self.uri if name == "." else f"{self.uri}/{name}")


class Counter:
    """A monotonic counter starting at 0, stored in a marker file's name so updates are atomic."""

    def __init__(self, folder: Folder, prefix: str):
        self._folder, self._prefix = folder, prefix

    def value(self) -> int:
        """Return the current value."""
        markers = self._folder.matching(f"{self._prefix}*")
        return max(
            (int(marker.removeprefix(self._prefix)) for marker in markers), default=0
        )

    def raise_to(self, new_value: int) -> None:
        """Advance the counter to ``new_value`` if it exceeds the current value."""
        current = self.value()
        if 0 < current < new_value:
            self._folder.rename(
                f"{self._prefix}{current}", f"{self._prefix}{new_value}"
            )
        elif current < new_value:
            self._folder.mark(f"{self._prefix}{new_value}")
