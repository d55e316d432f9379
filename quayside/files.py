"""Utilities for directories and small text files on any file system that Spark can read."""

import uuid

from pyspark.sql import SparkSession

_generated_paths: set[str] = set()


def generate_unique_path(parent: str, prefix: str, suffix: str = "") -> str:
    """Generate a unique path under ``parent``. Only these paths can be deleted by ``remove_own``."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}{suffix}"
    _generated_paths.add(path)
    return path


def is_own(path: str) -> bool:
    """Return whether this process generated the path with ``generate_unique_path``."""
    return path in _generated_paths


class HadoopFileSystem:
    """Wrapper for the file system at ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, directory: str) -> int:
        """Return a directory's total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = generate_unique_path(path.rpartition("/")[0], "_draft-")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        )
        self.remove_own(temp_path)
        return created

    def rename(self, path: str, target: str) -> None:
        """Publish a fully written file by moving it to ``target``."""
        if not self._fs.rename(self._path(path), self._path(target)):
            raise OSError(f"cannot move {path} to {target}")

    def remove_own(self, path: str) -> bool:
        """Delete a path only if this process got it from ``generate_unique_path``, else return False."""
        if not is_own(path):
            return False
        self._fs.delete(self._path(path), True)
        _generated_paths.discard(path)
        return True
