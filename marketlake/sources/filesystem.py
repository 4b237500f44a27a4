"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Schema of Spark's binaryFile source, which can list files without opening them.
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# By default, a file stream skips late files more than a week older than the latest file seen.
UNLIMITED_FILE_AGE = "36500d"


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API, for listings and small metadata files."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it is missing."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        fs, target_path = self.locate(path)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def move(self, source: str, destination: str) -> None:
        """Rename a folder within its file system, failing if the destination exists."""
        fs, target_path = self.locate(destination)
        if fs.exists(target_path):
            raise FileExistsError(destination)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"{source} could not be renamed to {destination}")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class TemporaryFolder:
    """A uniquely named temporary folder. An instance only ever deletes the folder it created.

    The folder is deleted when Spark exits, unless it is removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._system, self._created = HadoopFileSystem(spark).locate(self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
