"""File utilities for any Hadoop-compatible file system."""

from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._root).getLength()

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as file:
            file.write(text.encode())

    def text_of(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._child(name))) as file:
            return file.readAllBytes().decode()

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively."""
        self._files.delete(self._child(name), True)

    def uri(self) -> str:
        """Return the fully qualified URI, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._root).toString()

    @cached_property
    def _root(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._root.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
