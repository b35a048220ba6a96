"""Directory and small JSON file utilities for any file system that Spark supports."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from edgeloom.errors import ConcurrentWriteError, ConfigError

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
# Renaming onto an existing file fails on HDFS but overwrites it on a local file system.
_PUBLISH_LOCK = threading.Lock()


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path, ignoring any trailing slash."""
    return "/".join([str(folder).rstrip("/"), *names])


def validate_folder_name(description: str, name: str) -> str:
    """Validate that `name` is a single, non-hidden path segment with no glob characters, and return it."""
    if (
        not name
        or not name[0].isalnum()
        or not all(c.isalnum() or c in "_-" for c in name)
    ):
        raise ConfigError(
            f"{description} {name!r} must be a letter or digit, then letters, digits, _ or -"
        )
    return name


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory on the file system identified by its URI scheme. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._to_path = getattr(spark._jvm, _HADOOP_PATH)
        self._files, _ = resolve_hadoop_path(spark, self.path)

    def _entry(self, *names: str):
        return self._to_path(join_path(self.path, *names))

    def exists(self, *names: str) -> bool:
        """Return whether the directory, or the given path under it, exists."""
        return self._files.exists(self._entry(*names))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._entry()).getLength()

    def publish(self, name: str, write_fn: Callable[[str], Any]) -> bool:
        """Call `write_fn` on a hidden staging path, then atomically rename that path to `name`.

        Returns False without modifying the entry if `name` already exists. Readers never see
        partial output, and retrying a step after a crash is idempotent.
        """
        if self.exists(name):
            return False
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_fn(join_path(self.path, staging_name))
        with _PUBLISH_LOCK:
            return not self.exists(name) and self._files.rename(
                self._entry(staging_name), self._entry(name)
            )

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, document: Any) -> bool:
        """Atomically write a small JSON document, unless `name` already exists."""

        def write_json(path: str) -> None:
            stream = self._files.create(self._to_path(path), False)
            try:
                stream.write(json.dumps(document, indent=1).encode())
            finally:
                stream.close()

        return self.publish(name, write_json)


class Journal:
    """An append-only log of JSON document versions, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def latest(self) -> tuple[int, Any]:
        """Return the latest version number and document, or `(0, None)` if the journal is empty."""
        # Exponential search from the last known version needs few lookups, even for a long history.
        step = 1
        while step:
            if self._folder.exists(self._name(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known, (
            self._folder.read_json(self._name(self._known)) if self._known else None
        )

    def append(self, base_version: int, document: Any) -> None:
        """Commit the version after `base_version`, failing if a concurrent writer already has."""
        if not self._folder.publish_json(self._name(base_version + 1), document):
            raise ConcurrentWriteError(
                f"{self._folder.path} has changed since version {base_version}"
            )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
