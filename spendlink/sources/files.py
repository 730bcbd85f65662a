"""Small-file I/O through the Hadoop FileSystem API, to support any path that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._reserved: set[str] = set()
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _at(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._at(""))

    def has(self, relative_path: str) -> bool:
        return self._system.exists(self._at(relative_path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._at(""))

    def children(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's entries, or an empty list if it does not exist."""
        if not self.has(relative_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(relative_path))
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        target_path = self._at(relative_path)
        temp_path = self._at(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def reserve(self, parent: str) -> str:
        """Reserve a randomly named subdirectory of ``parent`` for writing, and return its relative path."""
        relative_path = f"{parent}/{uuid.uuid4().hex}"
        self._reserved.add(relative_path)
        return relative_path

    def release(self, relative_path: str) -> None:
        """Delete a subdirectory reserved by this instance. Any other path is ignored."""
        if relative_path in self._reserved:
            self._reserved.remove(relative_path)
            self._system.delete(self._at(relative_path), True)
