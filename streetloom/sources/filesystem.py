"""File utilities for any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use on executors."""
    parts = urlsplit(uri)
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if parts.scheme == 's3a' else parts.scheme}://{parts.netloc}/"
    )
    return filesystem, root.rstrip("/") + re.sub(r"^[^:]*:(//[^/]*)?", "", uri)


@dataclass(frozen=True)
class SharedPath:
    """A fully qualified path on a Hadoop file system: local, HDFS or an object store."""

    uri: str
    _filesystem: Any
    _path_class: Any

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> SharedPath:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            filesystem.makeQualified(hadoop_path).toString(), filesystem, path_class
        )

    def __truediv__(self, name: str) -> SharedPath:
        return replace(self, uri=f"{self.uri}/{name}")

    @property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def folders(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, or an empty list if this path does not exist."""
        entries = self._filesystem.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create this directory and mark it for deletion on exit. Do nothing if it already exists."""
        if not self.exists():
            self.make_folder()
            self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Only use on directories created by this process."""
        self._filesystem.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_class(f"{self.uri}.{uuid.uuid4().hex}")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._filesystem.rename(temp_path, self._path):
            raise OSError(f"could not publish {self.uri}")
