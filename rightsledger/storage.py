"""Folder-level operations on any Hadoop-compatible file system (HDFS, S3, local and so on)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would take ``export [2].csv`` for a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A thin wrapper around Hadoop's FileSystem API. Handles metadata only, never table data."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def stamp(self, path: str) -> str:
        """Return a fingerprint: the qualified path, plus modification time and size for a file."""
        fs, hadoop_path = self._locate(path)
        if not self.exists(path) or self.is_folder(path):
            return self.qualified(path)
        status = fs.getFileStatus(hadoop_path)
        return (
            f"{self.qualified(path)} {status.getModificationTime()} {status.getLen()}"
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted names directly inside ``folder``, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small new file, failing if it exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> bool:
        """Rename a staged folder to its final path. Return False if the target already exists."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        return not fs.exists(hadoop_path) and fs.rename(
            self._path_class(source), hadoop_path
        )

    @contextmanager
    def temporary_folder(
        self, parent: str, keep_on_failure: bool = False
    ) -> Iterator[str]:
        """Yield a unique staging folder path that Spark's readers skip, and delete it on exit."""
        folder = f"{parent}/_work-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        succeeded = False
        try:
            yield folder
            succeeded = True
        finally:
            if succeeded or not keep_on_failure:
                fs.delete(hadoop_path, True)
