"""Path utilities for file systems shared by all cluster nodes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskPath:
    """A serializable shared path that Python tasks can open on executors."""

    scheme: str
    authority: str
    path: str

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        if self.scheme == "file":
            return arrow_fs.LocalFileSystem(), self.path
        scheme = _ARROW_SCHEMES.get(self.scheme, self.scheme)
        filesystem, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{self.authority}/")
        return filesystem, root.rstrip("/") + self.path


class SharedPath:
    """A path resolved with Spark's Hadoop configuration. Use only for metadata and small files."""

    def __init__(self, spark: SparkSession, location: object):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def contains(self, other: "SharedPath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self}".rstrip("/") + "/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_count(self) -> int:
        """Count the files in this directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, creating parent directories. Never overwrites."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file. Never overwrites."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_transient_folder(self) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator["SharedPath"]:
        """Create a new directory that is deleted recursively when the context exits."""
        self.make_transient_folder()
        try:
            yield self
        finally:
            self.remove_own()

    def remove_own(self) -> None:
        """Delete this directory recursively. Use only on directories this run created and named."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def for_tasks(self) -> TaskPath:
        """Return a serializable form of this path that can be sent to executors."""
        uri = self._path.toUri()
        return TaskPath(uri.getScheme(), uri.getAuthority() or "", uri.getPath())
