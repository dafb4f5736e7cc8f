"""Jobs that decode and validate the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.operators import messages
from senseweave.schemas import AUDIO, LOCATION, VISION, Modality
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_messages


def decode_vision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the video topic into a table of typed events."""
    return _decode_to_table(spark, data_dir, output_dir, VISION)


def decode_audio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the audio topic into a table of typed events."""
    return _decode_to_table(spark, data_dir, output_dir, AUDIO)


def decode_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the location topic into a table of typed events."""
    return _decode_to_table(spark, data_dir, output_dir, LOCATION)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages without a usable event time, each with its rejection reason.

    A single pass writes two partitions, ``outcome=passed`` and ``outcome=quarantined``.
    """
    folder = output_folder(spark, output_dir, "quarantine_messages")
    validated_df = messages.validate_messages(read_messages(spark, data_dir))
    labeled_df = validated_df.withColumn(
        "outcome", F.expr("if(reason IS NULL, 'passed', 'quarantined')")
    )
    written_df = write_table(labeled_df, f"{folder}/messages", partition_by=["outcome"])
    return written_df.filter("outcome = 'quarantined'").select(
        "message_id", "topic", "user_id", "payload", "reason"
    )


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling payload keys and JSON types against the declared schemas."""
    return messages.profile_payloads(read_messages(spark, data_dir))


def _decode_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, modality: Modality
) -> DataFrame:
    folder = output_folder(spark, output_dir, f"decode_{modality.name}")
    events_df = messages.decode_topic(read_messages(spark, data_dir), modality)
    return write_table(events_df, f"{folder}/{modality.name}_events")
