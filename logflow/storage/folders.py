"""Atomic folder writes on any Hadoop file system.

Data is written under a hidden ``_staging`` folder and renamed into place, so readers and
restarted jobs never see a partial write. Like Spark's default output committer, this requires a file
system with atomic folder renames. A run can only delete data that it wrote itself.
"""

import posixpath
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

KEEP_REPLACED = 3
KEEP_REPLACED_SETTING = "spark.logflow.keepReplaced"


@dataclass(frozen=True)
class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list["Folder"]:
        """List the files directly in this folder, including hidden ones, sorted by name."""
        entries = self._file_system.listStatus(self._hadoop_path)
        return [
            self / name
            for name in sorted(
                entry.getPath().getName() for entry in entries if entry.isFile()
            )
        ]

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode(errors="replace")

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist yet."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def write_once(self, write_fn: Callable[[str], None]) -> "OwnFolder | None":
        """Write the folder by calling ``write_fn`` with a staging path. Return it, or ``None`` if it already exists."""
        if self.exists():
            return None
        self._stage(write_fn).move_to(self)
        return OwnFolder(self.spark, self.path)

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Overwrite the folder by calling ``write_fn`` with a staging path.

        The previous version stays in place until the new one is complete, then moves to a sibling
        ``_replaced`` folder for rollback. The swap takes two renames, between which the folder does
        not exist. Of the versions written by this process, only the most recent few are retained.
        """
        staged = self._stage(write_fn)
        backup = self.parent / "_replaced" / staged.name
        written_at, retention = _own_outputs.get(self.path) or (
            None,
            self._new_retention(),
        )
        is_owned = self.exists() and self._changed_at() == written_at
        if self.exists():
            self.move_to(backup)
        try:
            staged.move_to(self)
        finally:
            if not self.exists() and backup.exists():
                backup.move_to(self)
        _own_outputs[self.path] = self._changed_at(), retention
        if is_owned:
            retention.add(OwnFolder(self.spark, backup.path))

    def _new_retention(self) -> "Retention":
        return Retention(
            int(self.spark.conf.get(KEEP_REPLACED_SETTING, str(KEEP_REPLACED)))
        )

    def _changed_at(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def _stage(self, write_fn: Callable[[str], None]) -> "Folder":
        staged = self.parent / "_staging" / f"{self.name}-{new_run_id()}"
        write_fn(staged.path)
        return staged

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder that the library created and named in this run, and can therefore delete."""

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class Retention:
    """Retention policy that keeps the last ``keep`` folders added, or all of them if ``keep`` is ``None``."""

    def __init__(self, keep: int | None):
        self._keep = keep
        self._folders: deque[OwnFolder] = deque()

    def add(self, folder: OwnFolder) -> None:
        if self._keep is not None:
            self._folders.append(folder)
            if len(self._folders) > self._keep:
                self._folders.popleft().discard()


# Maps each output path written by this process to its modification time and the backups this process owns.
_own_outputs: dict[str, tuple[int, Retention]] = {}


def new_run_id() -> str:
    """Generate a unique ID that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def read_folders(
    spark: SparkSession, schema: str, folders: Sequence[Folder]
) -> DataFrame:
    """Read Parquet files recursively from ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        # The limit tells the optimizer that there is nothing to read.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(
        *(folder.path for folder in folders), recursiveFileLookup=True
    )
