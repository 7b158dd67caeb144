"""File operations that the DataFrame API lacks, implemented with Spark's configured Hadoop FileSystem."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path), which resolves the same on every node."""
        return Location(
            self.spark, self._file_system.makeQualified(self._handle).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry directly in this directory matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._handle))

    def modification_times(self, pattern: str) -> dict[str, int]:
        """Map each path in this directory that matches a glob pattern to its modification time in milliseconds."""
        entries = self._file_system.globStatus((self / pattern)._handle) or []
        return {
            entry.getPath().toString(): entry.getModificationTime() for entry in entries
        }

    def set_modification_time(self, milliseconds: int) -> None:
        self._file_system.setTimes(self._handle, milliseconds, -1)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def touch(self) -> None:
        self._file_system.create(self._handle).close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._handle)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent directory must."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnFolder(Location):
    """A uniquely named directory created by this run. The library never deletes anything else."""

    @classmethod
    def create(cls, parent: Location, prefix: str) -> "OwnFolder":
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        folder.make_folder()
        return folder

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively. If order matters, ``first`` names a file to delete before the rest."""
        if first is not None:
            self._file_system.delete((self / first)._handle, False)
        self._file_system.delete(self._handle, True)
