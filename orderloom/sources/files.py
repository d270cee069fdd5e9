"""Filesystem operations that the DataFrame API does not provide.

They use the session's Hadoop configuration, so they access the same filesystems, with the same
credentials, as `spark.read`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a directory's immediate subdirectories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if there is none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class TemporaryFolder:
    """A temporary directory under `parent`, deleted on `close` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/orderloom-{uuid4().hex}"
        self._store, self._location = _get_filesystem_and_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
