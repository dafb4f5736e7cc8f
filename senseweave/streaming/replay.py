"""Replay a stored message log as a stream, batched by arrival time."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.time import bucket_start_second
from senseweave.schemas import MESSAGE_SCHEMA
from senseweave.sources.sinks import SUCCESS_MARKER_OPTIONS
from senseweave.sources.storage import StoragePath
from senseweave.sources.tables import stream_parquet


def replay_by_arrival(
    messages: DataFrame,
    period_seconds: int,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> StreamingQuery:
    """Run the query created by ``start_query``, with one micro-batch per arrival period.

    Messages are staged in parallel, partitioned by period. The partitions are then moved into the
    stream's source directory one at a time, so the file system must support atomic directory
    renames. An interrupted replay resumes where it stopped. Returns the stopped query.
    """
    spark = messages.sparkSession
    source_dir = f"{folder}/arrived"
    success_markers = StoragePath(spark, f"{folder}/waiting-*/_SUCCESS").matches()
    if success_markers:
        staging_dir = success_markers[0].removesuffix("/_SUCCESS")
        # A restarted query applies its last watermark only after a new file triggers a batch.
        messages.limit(0).write.mode("append").parquet(f"{source_dir}/resumed")
    else:
        staging_dir = f"{folder}/waiting-{uuid.uuid4().hex}"
        bucketed_df = messages.withColumn(
            "period", bucket_start_second("arrived_at", period_seconds)
        )
        bucketed_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            "period"
        ).parquet(staging_dir)
    StoragePath(spark, source_dir).make_folder()
    partition_paths = StoragePath(spark, f"{staging_dir}/period=*").matches()

    query = start_query(
        stream_parquet(spark, source_dir, MESSAGE_SCHEMA, split_backlog=False)
    )
    try:
        query.processAllAvailable()
        for period in sorted(int(path.rpartition("=")[2]) for path in partition_paths):
            previous_offset = _get_end_offset(query)
            staged_partition = StoragePath(spark, f"{staging_dir}/period={period}")
            staged_partition.move_to(
                StoragePath(spark, f"{source_dir}/period={period}")
            )
            # A poll that began just before the move may still report no new data.
            query.processAllAvailable()
            while _get_end_offset(query) == previous_offset:
                query.processAllAvailable()
    finally:
        query.stop()
    return query


def _get_end_offset(query: StreamingQuery) -> str:
    progress = query.lastProgress
    return str(progress.sources[0].endOffset if progress else None)
