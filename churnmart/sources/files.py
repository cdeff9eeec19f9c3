"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/") or "/"
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, so all nodes resolve it alike."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def depth(self) -> int:
        """The number of path components from the file system root."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).depth()

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))
        return self

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise FileExistsError(f"cannot move {name} to {self.path}/{new_name}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it.

        Raises:
            FileExistsError: the target already exists.
        """
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
