"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from senseweave.sources.storage import StoragePath

BatchWriter = Callable[[DataFrame, int], None]

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
ZERO_TRIGGER_INTERVAL = "0 seconds"

# Applied unless set in the session. RocksDB is needed because jobs that accept arbitrarily late
# events hold more state than fits on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The local file system has atomic renames and Hadoop checksums, so checkpointing can be simpler.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_CLUSTER_PARTITIONS = 200
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """The storage location and trigger configuration of a streaming job.

    With an ``interval`` such as ``"15 seconds"``, the job runs until stopped. Without one, it
    processes all available data and terminates.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return self.path(f"checkpoints/{name}")

    def each_batch(
        self, name: str, rows: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which must be idempotent."""
        return self._start(
            name, rows, rows.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def append_to_table(self, name: str, rows: DataFrame) -> StreamingQuery:
        """Append rows exactly once to the Parquet table ``name``."""
        writer = rows.writeStream.format("parquet").option("path", self.path(name))
        return self._start(name, rows, writer)

    def repeatedly(
        self, spark: SparkSession, name: str, action: Callable[[], None]
    ) -> StreamingQuery:
        """Run ``action`` once or at every trigger interval. It must track its own progress."""
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        # The rate stream has no progress to recover, so each run uses a new checkpoint.
        return self.each_batch(
            f"{name}-{uuid.uuid4().hex}", rate_stream, lambda *_: action()
        )

    def _start(
        self, name: str, rows: DataFrame, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint(name))
        with _temporary_defaults(rows.sparkSession, self._defaults(rows.sparkSession)):
            return writer.trigger(**trigger).start()

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        sc = spark.sparkContext
        # A stream's shuffle partition count is fixed, so start with at least one per core.
        min_partitions = 1 if sc.master.startswith("local") else _CLUSTER_PARTITIONS
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                max(sc.defaultParallelism, min_partitions)
            )
        }
        on_local_disk = StoragePath(spark, self.folder).absolute().startswith("file:")
        return (
            STATE_DEFAULTS
            | shuffle_conf
            | (_LOCAL_DISK_DEFAULTS if on_local_disk else {})
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Unlike a checkpoint, this leaves no files."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, even if some fail, then raise the first failure."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Apply defaults only during query startup, when the query copies the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
