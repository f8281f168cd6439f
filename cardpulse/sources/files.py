"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import time
import uuid
from itertools import count

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for the folder operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._location.suffix(f"/{name}") if name else self._location

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at(name))
        )
        # Fetch the paths as one string to avoid a Py4J round trip per entry.
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def partitions(self, column: str, name: str = "") -> list[str]:
        """Return the partition values of ``column`` in this folder or a subfolder, as strings."""
        prefix = f"{column}="
        return [
            entry.removeprefix(prefix)
            for entry in self.names(name)
            if entry.startswith(prefix)
        ]

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def date_in_name_order(self) -> bool:
        """Set increasing modification times in entry name order. Return False if the file system ignores them."""
        names = self.names()
        mtimes = dict(zip(names, count(time.time_ns() // 1_000_000 - len(names))))
        for name, mtime_ms in mtimes.items():
            self._files.setTimes(self._at(name), mtime_ms, -1)
        return all(
            self._files.getFileStatus(self._at(name)).getModificationTime()
            == mtimes[name]
            for name in names[:2]
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries the caller created."""
        self._files.delete(self._at(name), True)

    def remove_at_exit(self) -> None:
        """Delete this folder when the application exits. Use only on folders the caller created."""
        self._files.deleteOnExit(self._location)
