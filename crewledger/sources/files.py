"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> str:
        """Resolve a path against this directory. Absolute paths are left as they are."""
        return self._child(name).toString()

    def create(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List entry names in this directory or a subdirectory; empty if it doesn't exist."""
        if not self.holds(subdir):
            return []
        statuses = self._file_system.listStatus(self._child(subdir))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._child(name)
        temp_path = self._new_path(target.getParent(), f".{uuid.uuid4().hex}.pending")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(target.toString())

    def restrict_to_owner(self, name: str) -> None:
        """Set owner-only permissions on a path, and raise if the file system ignores them."""
        target = self._child(name)
        owner_only = self._hadoop.permission.FsPermission("700")
        self._file_system.setPermission(target, owner_only)
        if self._file_system.getFileStatus(target).getPermission().toShort() & 0o077:
            raise PermissionError(
                f"{target.toString()} is still open, and must be expired by hand"
            )

    def discard(self) -> None:
        """Delete this directory recursively. Use only on one the caller just created."""
        self._file_system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete this directory when the application exits. Use only on one it just created."""
        self._file_system.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._new_path(self._path, name)
