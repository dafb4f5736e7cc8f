"""Table sinks: write-once tables, partition overwrites and idempotent micro-batch writes."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from senseweave.sources.storage import StoragePath

BATCH_COLUMN = "batch"
SNAPSHOT_EVERY = 32
# Force the `_SUCCESS` marker, even on clusters that disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_WITHDRAWN = "withdrawn"
_PART = "part"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(?P<folder>.*/{BATCH_COLUMN}=(?P<batch>\d+)/[^/]+)/_SUCCESS"
)
_MAX_LOOKUPS = 64


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    writer = rows.write.format(file_format).option("ignoreNullFields", False)
    writer.partitionBy(*partition_by).save(path)
    return rows.sparkSession.read.format(file_format).schema(rows.schema).load(path)


def replace_partitions(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and read the table back.

    Each task writes a file per partition it has rows for, so rebalance input that spans many.
    """
    writer = rows.write.partitionBy(column).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_run(rows: DataFrame, path: str) -> None:
    """Append one run's rows as the next batch of the :class:`BatchLog` at ``path``."""
    log = BatchLog(rows.sparkSession, path, rows.schema.toDDL())
    log.append(rows, log.next_batch_id())


class BatchLog:
    """An append-only ``foreachBatch`` sink with exactly-once semantics.

    Each write attempt uses its own directory and is committed only when Spark writes the
    ``_SUCCESS`` marker. Nothing is overwritten or renamed, which suits object stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._format = file_format
        self._partition_by = partition_by

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, selecting the log's columns. Replaying a committed batch writes nothing."""
        self._append(rows, rows, batch_id)

    def journal(
        self, batch_df: DataFrame, results_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write a batch's expensive-to-compute results and read them back.

        A replay returns the stored results without recomputing them.
        """
        self._append(batch_df, results_df, batch_id)
        return self.read([batch_id])

    def next_batch_id(self) -> int:
        """Return the first uncommitted batch ID, assuming IDs are contiguous from 0.

        Uses binary search, since the cost of a directory listing grows with the log.
        """
        upper_bound = 1
        while self._finished([upper_bound - 1]):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, key=lambda n: not self._finished([n])
        )

    def folder_of(self, batch_id: int) -> str:
        """Return the directory of a committed batch."""
        return self._finished([batch_id])[batch_id]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's batch ID in the ``batch`` column."""
        return self.read_folders(list(self._finished(batch_ids).values()))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Like :meth:`read_numbered`, but read the given batch or partition directories."""
        schema = StructType([*self._schema, StructField(BATCH_COLUMN, LongType())])
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.format(self._format).schema(schema)
        return reader.option("basePath", self._path).load(folders).drop("attempt")

    def _append(self, batch_df: DataFrame, rows: DataFrame, batch_id: int) -> None:
        if self._finished([batch_id]):
            # Spark only commits streaming state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        folder = f"{self._path}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4()}"
        writer = rows.selectExpr(*self._schema.names).write.partitionBy(
            *self._partition_by
        )
        writer.options(ignoreNullFields=False, **SUCCESS_MARKER_OPTIONS).save(
            folder, self._format
        )

    def _finished(self, batch_ids: Sequence[int] | None) -> dict[int, str]:
        """Map committed batch IDs to directories, by direct lookup if few, otherwise by listing."""
        if batch_ids is not None and not batch_ids:
            return {}
        direct_lookup = batch_ids and len(batch_ids) <= _MAX_LOOKUPS
        id_glob = f"{{{','.join(map(str, batch_ids))}}}" if direct_lookup else "*"
        markers = StoragePath(
            self._spark, f"{self._path}/{BATCH_COLUMN}={id_glob}/attempt=*/_SUCCESS"
        )
        committed = {
            int(m["batch"]): m["folder"]
            for m in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers.matches())
        }
        return {
            n: folder
            for n, folder in committed.items()
            if batch_ids is None or n in batch_ids
        }


class RevisionTable:
    """A merge-on-read table for streaming upserts. Reads return each key's latest revision.

    ``partition`` is an integer SQL expression over the keys, such as a day number. Each batch
    writes only changed rows, compacts any partition that has reached ``snapshot_every``
    revisions, and writes an index of each partition's directories. The cost of reading or
    updating a partition therefore doesn't grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str = "0",
        snapshot_every: int = SNAPSHOT_EVERY,
    ) -> None:
        revision_schema = f"{schema}, {_WITHDRAWN} BOOLEAN, {_PART} BIGINT"
        self._log = BatchLog(spark, path, revision_schema, partition_by=[_PART])
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._partition = F.expr(f"bigint({partition})")
        self._snapshot_every = snapshot_every

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update ``rows``, which must have unique keys."""
        self._write(rows.withColumn(_WITHDRAWN, F.lit(False)), batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the differences."""
        joined = self._packed(old_df, "old").join(
            self._packed(new_df, "new"), self._keys, "full"
        )
        changes = joined.filter("old IS DISTINCT FROM new")
        is_deleted = F.isnull("new").alias(_WITHDRAWN)
        self._write(changes.select(*self._keys, "new.*", is_deleted), batch_id)

    def next_batch_id(self) -> int:
        """Return the ID following the last batch that was both written and indexed."""
        next_id = self._log.next_batch_id()
        return (
            next_id
            if next_id == 0 or self._index_file(next_id - 1).exists()
            else next_id - 1
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ID ``before``.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        index = self._index(self.next_batch_id() if before is None else before)
        if index and near is not None:
            part_ids = {
                str(part)
                for (part,) in near.select(self._partition).distinct().collect()
            }
            index = {
                part: folders for part, folders in index.items() if part in part_ids
            }
        return self._current(index.values())

    def _current(self, partitions: Collection[list[str]]) -> DataFrame:
        paths = [
            f"{self._path}/{folder}" for folders in partitions for folder in folders
        ]
        revisions = self._log.read_folders(paths).drop(_PART)
        columns = revisions.drop(BATCH_COLUMN, _WITHDRAWN).columns
        if any(len(folders) > 1 for folders in partitions):
            values = F.struct(*revisions.drop(*self._keys).columns)
            latest = revisions.groupBy(*self._keys).agg(
                F.max_by(values, BATCH_COLUMN).alias("latest")
            )
            revisions = latest.select(*self._keys, "latest.*")
        return revisions.filter(f"NOT {_WITHDRAWN}").select(*columns)

    def _packed(self, rows: DataFrame, struct_name: str) -> DataFrame:
        value_columns = sorted(set(rows.columns) - set(self._keys))
        return rows.select(*self._keys, F.struct(*value_columns).alias(struct_name))

    def _index_file(self, name: int | str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/_index/{name}.json")

    def _index(self, before: int) -> dict[str, list[str]]:
        return json.loads(self._index_file(before - 1).read_text()) if before else {}

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        index = self._index(batch_id)
        if to_compact := [
            part
            for part, folders in index.items()
            if len(folders) >= self._snapshot_every
        ]:
            existing = self._current([index.pop(part) for part in to_compact])
            old_df = self._packed(existing.withColumn(_WITHDRAWN, F.lit(False)), "old")
            joined = old_df.join(self._packed(changes, "new"), self._keys, "full")
            changes = joined.withColumn("new", F.coalesce("new", "old")).select(
                *self._keys, "new.*"
            )
        rebalanced = changes.withColumn(_PART, self._partition).hint("rebalance", _PART)
        self._log.append(rebalanced, batch_id)
        if self._index_file(batch_id).exists():
            return
        new_folders = StoragePath(
            self._spark, f"{self._log.folder_of(batch_id)}/{_PART}=*"
        ).matches()
        for folder in new_folders:
            relative_path = folder[folder.rindex(f"{BATCH_COLUMN}=") :]
            index.setdefault(folder.rpartition("=")[2], []).append(relative_path)
        temp_file = self._index_file(f"draft-{uuid.uuid4()}")
        temp_file.write_text(json.dumps(index))
        temp_file.move_to(self._index_file(batch_id))
