"""Enforce a retention period on the history tables."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.operators.retention import (
    HISTORY_TABLES,
    summarize_retention,
    read_with_row_time,
)
from senseweave.session import run_concurrently
from senseweave.sources.storage import StoragePath, output_folder
from senseweave.sources.tables import has_table, read_table, table_path


def expire_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 3, 6, tzinfo=UTC),
) -> DataFrame:
    """Copy the history tables, excluding rows older than ``cutoff`` and their model replies.

    ``output_dir`` becomes a data directory to which expired rows are never written; rows with a
    null timestamp are retained. The input is not modified and is left for its owner to delete. Each
    table is committed atomically, and a rerun writes only the missing tables. The result reconciles
    all source rows against the output as read back, by table and user.
    """
    target_dir = output_folder(spark, output_dir, "expire_history")
    marker = StoragePath(spark, f"{target_dir}/_kept-from-{cutoff.timestamp()}")
    if not marker.exists() and any(
        has_table(spark, target_dir, table) for table in HISTORY_TABLES
    ):
        raise FileExistsError(
            f"{target_dir} has tables that weren't written for this cutoff."
        )
    marker.touch()
    read_source = partial(read_table, spark, data_dir)
    read_target = partial(read_table, spark, target_dir)

    def write_retained_rows(table: str) -> DataFrame:
        source_df = read_with_row_time(read_source, table)
        if not has_table(spark, target_dir, table):
            staging_dir = f"{target_dir}/_drafts/{uuid.uuid4().hex}"
            retained_df = source_df.filter(
                F.isnull("row_time") | (F.col("row_time") >= cutoff)
            )
            retained_df.select(*read_source(table).columns).write.parquet(staging_dir)
            StoragePath(spark, staging_dir).move_to(
                StoragePath(spark, table_path(target_dir, table))
            )
        return source_df

    source_dfs = run_concurrently(
        spark, *(partial(write_retained_rows, table) for table in HISTORY_TABLES)
    )
    summary_dfs = (
        summarize_retention(source_df, read_with_row_time(read_target, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, source_df in zip(HISTORY_TABLES, source_dfs)
    )
    return reduce(DataFrame.union, summary_dfs)
