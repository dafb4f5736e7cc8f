"""Kafka-backed and file-backed sensor topics. Both use the ``topic_messages`` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.schemas import DEFAULT_USER_ID, MESSAGE_SCHEMA, TOPICS
from senseweave.sources.sinks import BatchLog
from senseweave.sources.storage import StoragePath
from senseweave.sources.tables import repartition_small_file, stream_parquet

StartingOffsets = Literal["earliest", "latest"]

# A Kafka message ID packs the offset in the high bits and the partition in this many low bits.
_PARTITION_BITS = 20


class Topics(Protocol):
    """A message log that producers publish to and consumers subscribe to."""

    def publish(self, messages: DataFrame, topic: str, batch_id: int) -> None:
        """Append one batch of messages to a topic."""

    def stream(
        self, start: StartingOffsets, state_dir: str, split_backlog: bool = True
    ) -> DataFrame:
        """Subscribe to the topics. ``start`` applies only to the first run with ``state_dir``.

        Disable ``split_backlog`` upstream of a watermark, or later backlog batches will be late data.
        """


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet files under ``path``, also readable as a ``topic_messages`` table.

    Publishing is idempotent, so a replayed batch creates no duplicates.
    """

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame, topic: str, batch_id: int) -> None:
        self._log(topic).append(messages, batch_id)

    def published(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Return all messages published to the given topics so far."""
        return reduce(DataFrame.union, (self._log(topic).read() for topic in topics))

    def stream(
        self, start: StartingOffsets, state_dir: str, split_backlog: bool = True
    ) -> DataFrame:
        _check_start(start)
        messages = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, split_backlog)
        if start == "latest":
            # Record the first subscription time so a restart still reads the messages it missed.
            marker = StoragePath(self.spark, f"{state_dir}/_subscribed")
            marker.touch()
            subscribed_at = F.timestamp_millis(F.lit(marker.modified_millis()))
            messages = messages.filter(
                F.col("_metadata.file_modification_time") >= subscribed_at
            )
        return repartition_small_file(messages, self.path)

    def _log(self, topic: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/feed={topic}", MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics keyed by user ID. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. Spark's Kafka sink is at-least-once; the
    resulting duplicates do not affect fusion.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, topic: str, batch_id: int) -> None:
        writer = to_kafka_records(messages).write.format(self.connector).mode("append")
        writer.options(**self._options(topic=topic)).save()

    def stream(
        self, start: StartingOffsets, state_dir: str, split_backlog: bool = True
    ) -> DataFrame:
        _check_start(start)
        options = self._options(subscribe=",".join(TOPICS), startingOffsets=start)
        reader = self.spark.readStream.format(self.connector).options(**options)
        return from_kafka_records(reader.load())

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Serialize messages to Kafka's ``key`` and ``value`` columns as UTF-8."""
    return messages.selectExpr(
        "CAST(user_id AS BINARY) AS key", "CAST(payload AS BINARY) AS value"
    )


def from_kafka_records(
    records: DataFrame, default_user_id: str = DEFAULT_USER_ID
) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.coalesce(F.col("key").cast("string"), F.lit(default_user_id)).alias(
            "user_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _check_start(start: str) -> None:
    if start not in get_args(StartingOffsets):
        raise ValueError(
            f"start must be one of {get_args(StartingOffsets)}, not {start!r}"
        )
