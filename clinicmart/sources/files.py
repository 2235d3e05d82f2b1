"""File operations missing from the DataFrame API, using the session's Hadoop file system configuration."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and host, which identifies the directory on every node."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._to_path(self.path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def names_backwards(self, pattern: str = "*") -> Iterator[str]:
        """Iterate over matching names in reverse sorted order, fetching each lazily."""
        statuses = self._glob(pattern)
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sorted order, or None, without fetching the other names."""
        return next(self.names_backwards(pattern), None)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._to_path(self.path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{uuid4().hex}.draft"
        with closing(
            self._files.create(self._to_path(self.path, temp_name), False)
        ) as stream:
            stream.write(bytearray(content))
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move an entry within the same file system. Raise ``FileExistsError`` if the destination exists."""
        target = self._to_path(destination)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(destination)
        if not self._files.rename(self._to_path(self.path, name), target):
            raise OSError(f"Could not move {name} to {destination}")

    def remove_when_spark_exits(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._to_path(self.path))

    def remove_now(self) -> None:
        """Delete the directory immediately if ``remove_when_spark_exits`` marked it; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._to_path(self.path)):
            self._files.delete(self._to_path(self.path), True)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._to_path(self.path, pattern)) or []
