"""Folder listings and small marker files, on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. As in Spark, no scheme means the default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._as_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file using :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._as_path(self._path, f".{uuid4().hex}.tmp")
        target = self._as_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if name in self or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another path under this folder."""
        target = self._as_path(self._path, new_name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._as_path(self._path, name), target):
            raise OSError(f"{self.uri}/{name} could not be moved to {new_name}")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.isFile(self._path)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._as_path(self._path, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(child)
        self._system.deleteOnExit(child)
        return child.toString()
