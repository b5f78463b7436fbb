"""File and directory utilities backed by the session's Hadoop file system."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store. Intended for marker files and listings, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._hadoop_conf = spark._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path.getFileSystem(self._hadoop_conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    def parent(self) -> Location:
        """Return the parent directory."""
        return Location(self.spark, self.qualified().rpartition("/")[0] + "/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def any_entry(self) -> Location | None:
        """Return an arbitrary entry of this directory, or None if it is empty or missing."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return self / entries[0].getPath().getName() if len(entries) else None

    def version(self) -> str:
        """Return a fingerprint that changes when data is written at this path, or an empty string if it has no data."""
        return self._version_of(self._hadoop_path) if self.exists() else ""

    def versions(self, prefix: str) -> dict[str, str]:
        """Return the ``version`` of each directory entry whose name starts with ``prefix``."""
        paths = (
            [
                entry.getPath()
                for entry in self._file_system.listStatus(self._hadoop_path)
            ]
            if self.exists()
            else []
        )
        return {
            name: self._version_of(path)
            for path in paths
            if (name := path.getName()).startswith(prefix)
        }

    def _version_of(self, path) -> str:
        """Fingerprint a path. File count and size detect appends; one entry's name and mtime detect overwrites."""
        summary = self._file_system.getContentSummary(path)
        entries = self._file_system.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                return f"{summary.getFileCount()} {summary.getLength()} {name} {entry.getModificationTime()}"
        return ""

    def write_json(self, value: Any) -> None:
        """Overwrite this file with a small JSON document."""
        writer = self._file_system.create(self._hadoop_path, True)
        try:
            writer.write(json.dumps(value).encode())
        finally:
            writer.close()

    def read_json(self) -> Any:
        """Read and parse this file as JSON."""
        reader = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(reader.readAllBytes())
        finally:
            reader.close()

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so readers can never see a partial write."""
        self._file_system.create(self._hadoop_path, True).close()

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, without creating a ``.crc`` sidecar file on local disk."""
        target_fs = target._file_system
        if target_fs.getUri().getScheme() == "file":
            target_fs = target_fs.getRawFileSystem()
        reader = self._file_system.open(self._hadoop_path)
        writer = target_fs.create(target._hadoop_path, True)
        io_utils = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils")
        io_utils.copyBytes(reader, writer, self._hadoop_conf, True)


class TemporaryFolder(Location):
    """A uniquely named directory, created on construction and deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/lotline-stage-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


def run_once(marker: Location, step: Callable[[], object]) -> None:
    """Run ``step`` unless ``marker`` shows that an earlier attempt completed it.

    The step must be idempotent, because an attempt can fail after running it but before writing the marker.
    """
    if not marker.exists():
        step()
        marker.touch()


class JsonCheckpoint:
    """A small JSON value, computed once and persisted in a directory so that a rerun can resume from it."""

    def __init__(self, directory: Location, name: str):
        self._file = directory / f"{name}.json"
        self._complete = directory / f"_RECORDED_{name}"

    def read(self) -> Any:
        """Return the checkpointed value, or None if none has been committed."""
        return self._file.read_json() if self._complete.exists() else None

    def keep(self, compute: Callable[[], Any]) -> Any:
        """Return the checkpointed value, first saving the result of ``compute`` if there is none."""
        run_once(self._complete, lambda: self._file.write_json(compute()))
        return self.read()


def digest(value: object) -> str:
    """Return a deterministic, filename-safe hash of strings and numbers, or lists and dicts of them."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]


def version_marker(directory: Location, source_version: object) -> Location:
    """Return the marker path that records a directory's source version. Overwriting the directory deletes it."""
    return directory / f"_WRITTEN_FROM_{digest(source_version)}"
