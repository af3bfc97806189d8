"""Directory and small text file operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def uri_path(self) -> str:
        """Return the absolute path without scheme and host, with a trailing slash."""
        return self._path.toUri().getPath().rstrip("/") + "/"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        return [self._relative(status) for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self}/{name} was written by another run")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def move(self, name: str, target: Folder) -> None:
        """Move a file or subdirectory into ``target`` by renaming it. The destination must not already exist."""
        target.create()
        if target.holds(name) or not self._system.rename(
            self._child(name), target._child(name)
        ):
            raise OSError(f"Could not move {self}/{name} to {target}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on a directory that the caller has just created."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self}/")
