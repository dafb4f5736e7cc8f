"""Exactly-once incremental processing for inputs not tracked by a streaming checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from senseweave.sources.sinks import SNAPSHOT_EVERY, BatchLog, RevisionTable
from senseweave.sources.storage import StoragePath


class Journal:
    """A write-ahead log of expensive results. Each batch is persisted, delivered, then marked done.

    The first column of ``schema`` is the input ID. ``deliver`` receives a persisted batch and its
    batch ID, and must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        deliver: Callable[[DataFrame, int], None],
    ) -> None:
        id_field = schema.partition(",")[0]
        self.log = BatchLog(spark, path, schema)
        self._id = id_field.split()[0]
        self._older_ids = RevisionTable(spark, f"{path}-ids", id_field, [self._id])
        self._spark = spark
        self._path = path
        self._deliver = deliver

    def seen(self) -> DataFrame | None:
        """Deliver any pending batch and return the processed IDs, or ``None`` if the log is new.

        IDs from older batches are compacted into a table, so only recent batches are read.
        """
        next_batch_id = self._settle()
        if not next_batch_id:
            return None
        for compaction_id in range(
            self._older_ids.next_batch_id(), next_batch_id // SNAPSHOT_EVERY
        ):
            batch_ids = range(
                compaction_id * SNAPSHOT_EVERY, (compaction_id + 1) * SNAPSHOT_EVERY
            )
            self._older_ids.upsert(
                self.log.read(batch_ids).select(self._id).distinct(), compaction_id
            )
        recent_df = self.log.read(
            range(next_batch_id - next_batch_id % SNAPSHOT_EVERY, next_batch_id)
        )
        return self._older_ids.read().union(recent_df.select(self._id))

    def add(self, outcomes: DataFrame) -> None:
        """Persist and deliver the next batch."""
        self.log.append(outcomes, self._settle())
        self._settle()

    def _settle(self) -> int:
        """Deliver the last batch if it has no delivery marker, and return the next batch ID."""
        last_batch_id = self.log.next_batch_id() - 1
        delivery_marker = StoragePath(
            self._spark, f"{self._path}/_delivered/{last_batch_id}"
        )
        if last_batch_id >= 0 and not delivery_marker.exists():
            self._deliver(self.log.read([last_batch_id]), last_batch_id)
            delivery_marker.touch()
        return last_batch_id + 1
