"""File operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given a URI from ``DataFrame.inputFiles``."""
    java_uri = getattr(spark._jvm, "java.net.URI")(uri)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including the file system scheme."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return join_path(self.path, name)

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def has_folder(self, name: str) -> bool:
        return self._system.isDirectory(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        return sorted(status.getPath().getName() for status in self._listing())

    def file_names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the regular files that start with ``prefix``."""
        names = (
            status.getPath().getName() for status in self._listing() if status.isFile()
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file via a temp file and a rename, so partial writes are never visible."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self.child(name)} exists; is another job writing here?"
            )

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def _listing(self):
        return self._system.listStatus(self._root) if self.exists() else []


class ManagedFolder(Folder):
    """A new, uniquely named directory. Only directories of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, name_prefix: str):
        self.name = f"{name_prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, join_path(parent, self.name))

    def remove(self) -> None:
        self._system.delete(self._root, True)
