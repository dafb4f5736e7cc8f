"""Context storage in a plain Parquet table, partitioned by date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.schemas import CONTEXT_SCHEMA
from senseweave.session import with_settings
from senseweave.sources.sinks import BatchLog, replace_partitions
from senseweave.sources.storage import StoragePath, checkpoint

DATE = "context_date"
# With more dates than this, writing without a shuffle would create too many small files.
FEW_DATES_THRESHOLD = 16
_ROW_GROUP_BYTES = 128 * 1024**2
_SCHEMA = f"{CONTEXT_SCHEMA}, outcome STRING, merge_id BIGINT, {DATE} DATE"


class ContextTable:
    """Contexts partitioned by ``context_date``. Only one writer at a time may overwrite or merge.

    Contexts are shuffled by date before writing, unless they span at most ``few_dates`` dates.
    Counting the dates takes an extra pass, so leave it at 0 when they are expensive to compute.
    """

    def __init__(self, spark: SparkSession, path: str, few_dates: int = 0) -> None:
        self._spark = spark
        self._path = path
        self._few_dates = few_dates
        self._staged = BatchLog(spark, f"{path}/_merges", _SCHEMA)
        self._marker = StoragePath(spark, f"{path}/_SUCCESS")

    def exists(self) -> bool:
        """Return whether any write to the table has completed."""
        return self._marker.exists()

    def read(self) -> DataFrame:
        """Read all contexts, each with the ``outcome`` and ``merge_id`` of its latest merge."""
        StoragePath(self._spark, self._path).make_folder()
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    def replace_dates(self, contexts: DataFrame) -> DataFrame:
        """Overwrite the date partitions in ``contexts`` and read its columns back for all dates."""
        self._finish_last_merge()
        return self._write(contexts)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the affected dates as ``combine(stored_df, updates_df)``; return all contexts.

        Overwriting a partition isn't atomic, so the merged partitions are first staged in full. If
        a run stops while copying them, the next run completes the copy before reading the table.

        ``combine`` must treat each date independently. It is called separately for new partitions,
        with an empty stored DataFrame, so that no join has to shuffle their rows.
        """
        self._finish_last_merge()
        merge_id = self._staged.next_batch_id()
        updates_df = checkpoint(updates_df)
        stored_df = self.read().join(
            _broadcast_distinct_dates(updates_df), DATE, "left_semi"
        )
        stored_dates_df = _broadcast_distinct_dates(stored_df)
        updated_partitions_df = combine(
            stored_df, updates_df.join(stored_dates_df, DATE, "left_semi")
        )
        new_partitions_df = combine(
            stored_df.limit(0), updates_df.join(stored_dates_df, DATE, "left_anti")
        )
        merged_df = updated_partitions_df.unionByName(new_partitions_df)
        self._staged.append(
            merged_df.withColumn("merge_id", F.lit(merge_id).cast("bigint")), merge_id
        )
        self._finish_last_merge()
        outcome = F.expr(f"if(merge_id = {merge_id}, outcome, 'unchanged')")
        return self.read().withColumn("outcome", outcome).drop("merge_id")

    def _finish_last_merge(self) -> None:
        merge_id = self._staged.next_batch_id() - 1
        applied_marker = StoragePath(
            self._spark, f"{self._path}/_merges/_applied-{merge_id}"
        )
        if merge_id >= 0 and not applied_marker.exists():
            self._write(self._staged.read([merge_id]))
            applied_marker.touch()

    def _write(self, contexts: DataFrame) -> DataFrame:
        table_df = replace_partitions(self._laid_out(contexts), self._path, DATE)
        # Spark doesn't write a _SUCCESS marker on dynamic partition overwrite.
        self._marker.touch()
        return table_df

    def _laid_out(self, contexts: DataFrame) -> DataFrame:
        num_dates = contexts.select(DATE).distinct().count() if self._few_dates else 0
        if not 0 < num_dates <= self._few_dates:
            return contexts.hint("rebalance", DATE)
        # Each task keeps one writer open per date, and they share one row group's memory budget.
        # Spark would fall back to sorting the task's rows as soon as it reached the writer limit.
        settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(num_dates + 1),
            "parquet.block.size": str(_ROW_GROUP_BYTES // num_dates),
        }
        return with_settings(contexts, settings)


def _broadcast_distinct_dates(contexts: DataFrame) -> DataFrame:
    # Context ids span under 40,000 years, so their dates always fit in a broadcast. The filter
    # drops nothing, but dynamic partition pruning requires a filter on this side of the join.
    return F.broadcast(
        contexts.select(DATE).filter(F.col(DATE) >= "1970-01-01").distinct()
    )
