"""Listing, renaming and small text file I/O on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class Location:
    """A path accessed with the session's Hadoop configuration. Not used for table data I/O."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path that no other writer or earlier attempt has used."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the canonical, fully qualified URI, resolving symlinks and relative segments."""
        fs, path = self._resolve()
        full_path = fs.makeQualified(path)
        if full_path.toUri().getScheme() == "file":
            return Path(full_path.toUri().getPath()).resolve().as_uri()
        return (
            fs.resolvePath(full_path) if fs.exists(full_path) else full_path
        ).toString()

    def has_content(self) -> bool:
        """Return whether this directory has any non-hidden entry, stopping at the first match."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return False
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            if not statuses.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return True
        return False

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name for name in entry_names if not name.startswith(_HIDDEN_PREFIXES)
        )

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, failing if it already exists."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete recursively. Callers use this only on paths they created in the same run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
