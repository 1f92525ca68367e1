"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through Hadoop to support ``hdfs://`` and ``s3a://`` URIs."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rsplit("/", 1)[-1]

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the scheme, which is session-independent."""
        return self._file_system.makeQualified(self._path).toString()

    def relative_to(self, base_dir: Location) -> str:
        """Return this path relative to the ``base_dir`` it was built from."""
        return self.uri.removeprefix(f"{base_dir.uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.qualified}/".startswith(f"{self.qualified.rstrip('/')}/")

    def children(self) -> list[Location]:
        """List directory entries sorted by name; empty if the directory does not exist."""
        return [self / name for name in sorted(self._entries())]

    def data_children(self) -> list[Location]:
        """List directory entries, excluding the hidden ones that Parquet readers skip."""
        return [
            child
            for child in self.children()
            if not child.name.startswith(_HIDDEN_PREFIXES)
        ]

    def data_sizes(self) -> dict[Location, int | None]:
        """Map each non-hidden entry to its size in bytes, or ``None`` for a directory."""
        return {
            self / name: None if entry.isDirectory() else entry.getLen()
            for name, entry in self._entries().items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_work_folder(self, prefix: str) -> WorkFolder:
        """Create a uniquely named subdirectory."""
        work_dir = WorkFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").uri)
        work_dir.make_folder()
        return work_dir

    def move_to(self, target: Location) -> None:
        target._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def _entries(self) -> dict:
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName(): entry for entry in entries}

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class WorkFolder(Location):
    """A working directory created by this run. No other location type supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def validate_no_overlap(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise if a target contains or is inside the source, as overwriting it would lose input."""
    source_location = Location(spark, source)
    for target in (Location(spark, target) for target in targets):
        if target.contains(source_location) or source_location.contains(target):
            raise ValueError(f"the output {target.uri} overlaps the input {source}")
