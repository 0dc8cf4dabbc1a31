"""Lightweight file operations on the Hadoop file system that Spark resolves for a path."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def absolute(self) -> str:
        return self._fs.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._root).getLength()

    def delete(self) -> None:
        """Delete the directory recursively. Only use this on directories the caller wrote."""
        self._fs.delete(self._root, True)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def entries(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        staging_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self._rename(staging_path, name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return a subdirectory's path, creating it atomically with ``write_fn`` if it is missing."""
        if not self.holds(name):
            staging_dir = f"draft-{uuid.uuid4().hex}"
            write_fn(f"{self.path}/{staging_dir}")
            self._rename(self._entry(staging_dir), name)
        return f"{self.path}/{name}"

    def take(self, source: "Folder", name: str) -> None:
        """Move an entry from ``source`` into this directory. Both must be on the same file system."""
        self._rename(source._entry(name), name)

    def _rename(self, source_path, name: str) -> None:
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        if not self._fs.rename(source_path, self._entry(name)):
            raise OSError(f"could not move {source_path} to {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)
