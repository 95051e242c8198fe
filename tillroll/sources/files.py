"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, object store or local)."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._hadoop_path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List the names of this directory's entries."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the lexicographically last entry matching the glob pattern, or None if there is no match."""
        matches = self._files.globStatus((self / pattern)._hadoop_path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(temp_dir._hadoop_path)
        self._files.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir
