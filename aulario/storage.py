"""Folders on the cluster's shared file system, and scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from aulario.session import is_local_mode

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar(
    "scratch folders of the current scope"
)

# Empty marker file identifying outputs written by this application. Other outputs are never deleted.
_WRITER_MARKER = f"_written-by-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at ``relative_path`` under this folder."""
        return self._file_system.exists(self._location.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file in this folder."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        with closing(self._file_system.create(temp_file._location, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark_as_own(self) -> Folder:
        """Mark a newly written output as owned by this application, so ``remove_if_own`` can delete it."""
        self._file_system.createNewFile((self / _WRITER_MARKER)._location)
        return self

    def foreign_names(self) -> list[str]:
        """Return the names of output entries not written by Spark or this library."""
        return [
            name
            for name in self.names()
            if not name.startswith(("part-", "_SUCCESS", "_written-by-"))
        ]

    def remove_if_own(self) -> None:
        """Delete the output if this application wrote it and it has no externally added entries."""
        if self.holds(_WRITER_MARKER) and not self.foreign_names():
            self._file_system.delete(self._location, True)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root or tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, empty folder under ``spark.checkpoint.dir``, which only local mode may leave unset.

    It lasts until the enclosing ``scratch_scope`` ends, or else as long as the application.
    """
    folder = (
        Folder(spark, _get_scratch_root(spark))
        / f"aulario-{purpose}-{uuid.uuid4().hex}"
    ).create()
    folder._file_system.deleteOnExit(folder._location)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Intended for long-running jobs."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            # Failed deletions are retried on application exit.
            with suppress(Py4JJavaError):
                if folder._file_system.delete(folder._location, True):
                    folder._file_system.cancelDeleteOnExit(folder._location)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage, tolerates executor loss, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, "step") / "rows").path
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
