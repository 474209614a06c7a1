"""Folder and small-file operations on any Hadoop-compatible file system."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._handle).toString()

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._handle)

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the subfolders that match a glob pattern, sorted by path."""
        statuses = self._system.globStatus((self / pattern)._handle) or ()
        paths = sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )
        return [Folder(self.spark, path) for path in paths]

    def files(self) -> DataFrame:
        """Recursively list the data files with their ``path``, ``length`` and ``content``."""
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def rename(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path. Fails if the path already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the small text file at this path."""
        stream = self._system.open(self._handle)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
