"""Folder operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """List the non-hidden entries of a subfolder in sorted order. Return an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        if not len(statuses):
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J round trips per entry.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        entries = (
            token[:-1]
            for token in listing.split(f"{paths[0].getParent().toString()}/")[1:]
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must pass only entries that they wrote during the current run."""
        self._files.delete(self._at(name), True)
