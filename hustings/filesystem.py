"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# Writer options for any output checked with ``is_committed``; some clusters disable _SUCCESS files.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class FilePath:
    """A Hadoop path for listing directories and small JSON I/O. Use Spark's readers for tables."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def is_committed(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def children(self) -> list[FilePath]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def write_json(self, record: Any) -> None:
        """Write a small record as JSON, overwriting any existing file."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(json.dumps(record, ensure_ascii=False, indent=2).encode())

    def read_json(self) -> Any | None:
        """Read a record written by :meth:`write_json`; return ``None`` if missing or truncated."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            content = bytes(stream.readAllBytes())
        try:
            return json.loads(content)
        except ValueError:
            return None

    def discard_on_exit(self) -> None:
        """Register a temporary directory created by this application for deletion on exit."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def discard(self) -> None:
        """Delete this path now if it is registered for deletion on exit; otherwise do nothing."""
        file_system, path = self._resolve()
        if file_system.cancelDeleteOnExit(path):
            file_system.delete(path, True)

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
