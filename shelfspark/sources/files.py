"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._make_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._reserved: set[str] = set()
        self.location: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of the entries in a subdirectory."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = self.reserve(f"{name}.")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._path(temp_name), target
        ):
            self.release(temp_name)
            raise FileExistsError(self / name)

    def reserve(self, prefix: str, temporary: bool = False) -> str:
        """Reserve a unique name. If ``temporary``, create a directory deleted when Spark exits."""
        name = f"{prefix}{uuid4().hex}"
        self._reserved.add(name)
        if temporary:
            self._fs.mkdirs(self._path(name))
            self._fs.deleteOnExit(self._path(name))
        return name

    def release(self, name: str) -> None:
        """Recursively delete a path. It must have been reserved by this instance."""
        self._reserved.remove(name)
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._make_path(self / name)
