"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`; empty if it does not exist."""
        return [status.getPath().getName() for status in self._list(subdir)]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `a/*/*`."""
        pattern_depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-pattern_depth:])
            for status in statuses
        ]

    def depth(self) -> int:
        """Return the number of components in this directory's absolute path."""
        return self._fs.makeQualified(self._entry("")).depth()

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def last_name(self, subdir: str) -> str | None:
        """Return the last entry name in sort order, without fetching the others from the JVM."""
        statuses = self._list(subdir)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_path = self._entry(f"_drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._entry(name)
        self._fs.mkdirs(target_path.getParent())
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _list(self, subdir: str) -> Sequence[JavaObject]:
        # Unlike listStatus, globStatus returns sorted results.
        return self._fs.globStatus(self._entry(f"{subdir}/*")) or []

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A randomly named directory, created on construction and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._created = self._entry("")
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
