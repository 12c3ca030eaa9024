"""Utilities for paths and small metadata files on any file system Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Characters that are invalid or special in Hadoop paths, plus prefixes and suffixes that make Spark skip a file.
UNSAFE_NAME_PATTERN = r"[\x00-\x1f%/\\:*?\[\]{}=]|\A[._]|_\Z"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write is visible, so it is safe to retry."""


def escape_name(name: str) -> str:
    """Percent-encode unsafe characters so that ``name`` is a single path segment, preventing path traversal."""
    return re.sub(UNSAFE_NAME_PATTERN, lambda match: f"%{ord(match[0]):02X}", name)


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(root).toString()

    def __truediv__(self, child: str) -> str:
        """Return the URI of ``child`` within this directory, or ``child`` unchanged if it is already a URI."""
        return child if ":/" in child else f"{self.uri}/{child}"

    def create(self) -> None:
        self._system.mkdirs(self._new_path(self.uri))

    def has(self, child: str) -> bool:
        return self._system.exists(self._new_path(self / child))

    @contextmanager
    def temporary_child(self, purpose: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        path = self._new_path(self / f"{escape_name(purpose)}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        try:
            yield path.toString()
        finally:
            self._system.delete(path, True)

    def move(self, child: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        target_path = self._new_path(self / target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._new_path(self / child), target_path
        ):
            raise ConcurrentWriteError(
                f"{self / child} could not become {self / target}."
            )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, child: str) -> str:
        stream = self._system.open(self._new_path(self / child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, child: str, text: str) -> None:
        """Create a text file atomically. Raise ``ConcurrentWriteError`` if it already exists."""
        target_path = self._new_path(self / child)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        # Bypass Hadoop's local checksum files, which would make reads fail after a manual edit.
        filesystem = (
            self._system.getRawFileSystem()
            if "getRawFileSystem" in dir(self._system)
            else self._system
        )
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(f"{self / child} was created by another writer.")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._new_path(self / pattern)) or []


class Manifest:
    """The latest version of a directory's JSON manifest, which defines the data visible to readers.

    Data is first written to new directories, then committed atomically by publishing the next manifest version.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        latest_file = folder.last_name("_manifests/*.json")
        self.number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.content: dict = (
            json.loads(folder.read_text(f"_manifests/{latest_file}"))
            if latest_file
            else {}
        )

    def publish(self, **changes) -> None:
        """Publish the next manifest version, with ``changes`` applied to the current content."""
        content = {**self.content, **changes}
        self._folder.create_text(
            f"_manifests/{self.number + 1:010d}.json", json.dumps(content, indent=1)
        )
        self.number, self.content = self.number + 1, content
