"""Streaming fusion with a watermark that survives restarts.

Spark checkpoints a query's watermark, but not the per-input maximum event times it is derived
from. After a restart, a topic that was far ahead would be treated as having no events. Its latest
event is always in an open bucket, so the event time is read from the state store and replayed as
a *tick*: a heartbeat message with no ID that advances the topic's watermark but is excluded from
the fused contexts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from senseweave.functions.json import to_json_line
from senseweave.functions.time import format_event_time
from senseweave.operators.fusion import fuse_first_values
from senseweave.operators.messages import decode_events
from senseweave.schemas import (
    BUCKET_SECONDS,
    LATENESS_SECONDS,
    MESSAGE_SCHEMA,
    MODALITIES,
    TOPICS,
)
from senseweave.sources.storage import StoragePath
from senseweave.sources.tables import stream_parquet
from senseweave.streaming.runner import StreamJob


@dataclass(frozen=True)
class Watermark:
    """The watermark policy that sets how long a stream waits for late events.

    With ``per_topic``, the slowest topic determines the watermark: a lagging producer loses no
    data, but an idle one stalls all output. Otherwise, the latest event across topics determines it.
    """

    lateness_seconds: int = LATENESS_SECONDS
    per_topic: bool = True

    def fuse(
        self,
        messages: DataFrame,
        job: StreamJob,
        query_name: str,
        bucket_seconds: int = BUCKET_SECONDS,
    ) -> DataFrame:
        """Fuse messages using this watermark, for the query ``job`` will start as ``query_name``."""
        if not self.per_topic:
            return fuse_first_values(
                self._delayed(decode_events(messages)), bucket_seconds
            )

        messages = messages.unionByName(
            _read_tick_stream(messages.sparkSession, job, query_name)
        )
        topic_streams = (
            self._delayed(decode_events(messages, [modality]))
            for modality in MODALITIES
        )
        events = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), topic_streams
        )
        max_event_times = {
            t: F.max(F.when(F.col("topic") == t, F.col("event_time"))) for t in TOPICS
        }
        fused_df = fuse_first_values(
            events, bucket_seconds, sent=F.count("message_id"), **max_event_times
        )
        # The second predicate is always true. It keeps the optimizer from pruning the max event times.
        non_empty_buckets = fused_df.filter(
            (F.col("sent") > 0) & F.isnotnull(F.greatest(*TOPICS))
        )
        return non_empty_buckets.drop("sent", *TOPICS)

    def _delayed(self, events: DataFrame) -> DataFrame:
        return events.withWatermark("event_time", f"{self.lateness_seconds} seconds")


DEFAULT_WATERMARK = Watermark()


def get_last_watermark(query: StreamingQuery) -> Column | None:
    """Return the ``watermark`` of the query's last batch, or ``None`` if no batch has run."""
    watermark = query.lastProgress and query.lastProgress.eventTime.get("watermark")
    return F.to_timestamp(F.lit(watermark)).alias("watermark") if watermark else None


def _read_tick_stream(
    spark: SparkSession, job: StreamJob, query_name: str
) -> DataFrame:
    """Return the query's tick stream, first appending new ticks if it has committed batches."""
    tick_dir = job.path(f"ticks/{query_name}")
    StoragePath(spark, tick_dir).make_folder()
    if StoragePath(spark, f"{job.checkpoint(query_name)}/commits/[0-9]*").matches():
        _read_latest_event_times(spark, job.checkpoint(query_name)).select(
            "topic",
            to_json_line(format_event_time("second").alias("timestamp")).alias(
                "payload"
            ),
        ).write.mode("append").parquet(tick_dir)
    return stream_parquet(spark, tick_dir, MESSAGE_SCHEMA, split_backlog=False)


def _read_latest_event_times(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the latest event time (``second``) of each ``topic`` from the state store.

    These are identified by type, as the only top-level timestamps in the fusion state.
    """
    operator_ids = (
        spark.read.format("state-metadata").load(checkpoint).select("operatorId")
    )
    for (operator_id,) in operator_ids.collect():
        state_df = spark.read.load(checkpoint, "statestore", operatorId=operator_id)
        # Aggregation buffers have duplicate names, so rename them by position.
        buffers = enumerate(state_df.schema["value"].dataType)
        buffer_schema = StructType(
            [StructField(f"buffer_{i}", field.dataType) for i, field in buffers]
        )
        state_df = state_df.select(
            F.inline(F.array(F.col("value").cast(buffer_schema)))
        )
        timestamp_columns = [
            field.name for field in state_df.schema if field.dataType == TimestampType()
        ]
        if len(timestamp_columns) == len(TOPICS):
            epoch_seconds = F.array(
                *(F.unix_seconds(F.max(column)) for column in timestamp_columns)
            )
            latest_df = state_df.agg(
                F.map_from_arrays(F.lit(list(TOPICS)), epoch_seconds).alias("by_topic")
            )
            return latest_df.select(F.explode("by_topic").alias("topic", "second"))
    raise ValueError(f"{checkpoint} isn't of a query that has a watermark per topic.")
