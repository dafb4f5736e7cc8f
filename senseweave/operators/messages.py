"""Convert between JSON messages and typed events. Everything but profiling supports streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once, first_failed_check
from senseweave.functions.json import (
    json_type,
    parse_variant_map,
    parse_record,
    to_json_line,
)
from senseweave.functions.time import parse_event_time
from senseweave.schemas import MODALITIES, TOPICS, Modality


def decode_topic(
    messages: DataFrame, modality: Modality, non_finite: bool = False
) -> DataFrame:
    """Decode each message of a topic into a flat, typed row.

    Unparseable values, including the event time, become null.
    """
    topic_messages = messages.filter(F.col("topic") == modality.topic)
    decoded = with_columns_evaluated_once(
        topic_messages, event=parse_record("payload", modality.event_schema, non_finite)
    )
    flattened = decoded.select("message_id", "user_id", "event.*")
    return with_columns_evaluated_once(
        flattened, event_time=parse_event_time("timestamp")
    )


def decode_events(
    messages: DataFrame,
    modalities: Sequence[Modality] = MODALITIES,
    non_finite: bool = False,
) -> DataFrame:
    """Decode messages with a valid event time into a common schema for fusion.

    Each row has one struct per modality, and only the struct for its topic is populated. This
    reads all topics in one scan and parses each payload once, using its topic's schema.
    """
    topic = F.col("topic")
    sections = {
        m.name: F.when(
            topic == m.topic, parse_record("payload", m.section_schema, non_finite)
        )
        for m in modalities
    }
    decoded = with_columns_evaluated_once(
        messages.filter(topic.isin([m.topic for m in modalities])), **sections
    )
    raw_timestamp = F.coalesce(*(f"{name}.timestamp" for name in sections))
    aligned = decoded.select("message_id", "topic", "user_id", *sections)
    timestamped = with_columns_evaluated_once(
        aligned, event_time=parse_event_time(raw_timestamp)
    )
    return timestamped.filter("event_time IS NOT NULL")


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add the payload timestamp as raw ``time_text`` and parsed ``event_time`` (null if invalid)."""
    raw_timestamp = parse_record("payload", "timestamp STRING")["timestamp"]
    with_time_text = with_columns_evaluated_once(messages, time_text=raw_timestamp)
    return with_columns_evaluated_once(
        with_time_text, event_time=parse_event_time("time_text")
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return sensor messages with a valid ``event_time``, without decoding other fields."""
    timestamped = with_event_time(messages.filter(F.col("topic").isin(*TOPICS)))
    return timestamped.filter("event_time IS NOT NULL").drop("time_text")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_time`` and a rejection ``reason``, which is null for valid messages."""
    missing_timestamp = F.isnull("time_text")
    reason = first_failed_check(
        {
            "unknown_topic": ~F.col("topic").isin(*TOPICS),
            "not_json": missing_timestamp & F.isnull(parse_variant_map("payload")),
            "no_timestamp": missing_timestamp,
            "bad_timestamp": F.isnull("event_time"),
        }
    )
    return with_columns_evaluated_once(with_event_time(messages), reason=reason).drop(
        "time_text"
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, each with its rejection ``reason``."""
    return validate_messages(messages).filter("reason IS NOT NULL").drop("event_time")


def encode_messages(events: DataFrame, modality: Modality, id_column: str) -> DataFrame:
    """Serialize each event to a JSON message keyed by user, with ``id_column`` as its ID."""
    return events.select(
        F.col(id_column).alias("message_id"),
        F.lit(modality.topic).alias("topic"),
        "user_id",
        F.current_timestamp().alias("arrived_at"),
        to_json_line("source", *modality.fields).alias("payload"),
    )


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Count each topic's top-level keys by JSON type, and flag those declared in the schema."""
    fields = messages.filter(F.col("topic").isin(*TOPICS)).select(
        "topic",
        "arrived_at",
        F.explode(parse_variant_map("payload")).alias("field", "value"),
    )
    field_stats = fields.groupBy(
        "topic", "field", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    declared_fields = [
        f"{m.topic}.{name}" for m in MODALITIES for name in ("source", *m.fields)
    ]
    is_declared = (
        F.concat_ws(".", "topic", "field").isin(declared_fields).alias("declared")
    )
    return field_stats.select(
        "topic",
        "field",
        "json_type",
        is_declared,
        "messages",
        "first_seen",
        "last_seen",
    )
