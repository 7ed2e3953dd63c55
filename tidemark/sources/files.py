"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark creates this file in the output directory once a write has committed.
SUCCESS_MARKER = "_SUCCESS"
# An interrupted write leaves this staging directory behind.
UNCOMMITTED_DIR = "_temporary"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str = "") -> bool:
        """Return whether `name` exists, or check the directory itself if `name` is omitted."""
        return self._fs.exists(self._hadoop_path(self / name))

    def finished_subfolders(self) -> list[str]:
        """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
        if not self.has():
            return []
        entries = self._fs.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if self.has(f"{name}/{SUCCESS_MARKER}"))

    def read_text(self, name: str) -> str:
        """Return the contents of a marker file, or an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a marker file."""
        stream = self._fs.create(self._hadoop_path(self / name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
