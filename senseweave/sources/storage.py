"""Shared storage: working directories, reliable checkpoints and file system helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder of its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="senseweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI to a PyArrow file system and path, for use in Python tasks.

    Supports Arrow's URI schemes, such as file, hdfs, s3, gs and abfs, plus s3a.
    """
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "s3a":
        path = "s3" + path.removeprefix(scheme)
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


class StoragePath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def file_size(self) -> int | None:
        """Return the size in bytes, or ``None`` if the path is not a file."""
        status = self.exists() and self._system.getFileStatus(self._path)
        return status.getLen() if status and status.isFile() else None

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        statuses = self._system.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._system.createNewFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")
