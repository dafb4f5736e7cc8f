"""Fuse events into one context per user and time bucket, in batch or streaming mode.

Fusion is a single aggregation with a buffer the size of one context. Partial aggregation runs
before the shuffle, so skewed users or buckets add no extra cost. The result does not depend on
row order, duplicate messages or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.columns import last_non_null
from senseweave.functions.numbers import valid_confidence
from senseweave.functions.text import default_empty_array
from senseweave.functions.time import bucket_start_second, context_id, processing_time
from senseweave.primitives.joins import split_skewed_groups
from senseweave.schemas import BUCKET_SECONDS, MODALITIES, STRING_ARRAY, Modality
from senseweave.sources.storage import checkpoint

EVENT_ORDER = "struct(event_time, message_id)"
_FEED_BUCKET_KEY = ("user_id", "topic", "bucket_start")


def build_contexts(
    events: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    modalities: Sequence[Modality] = MODALITIES,
) -> DataFrame:
    """Build one nested context per user and non-empty time bucket."""
    fused = fuse_first_values(events, bucket_seconds, modalities)
    return assemble_contexts(fused.drop("events"), modalities)


def fuse_first_values(
    events: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    modalities: Sequence[Modality] = MODALITIES,
    **aggregates: Column,
) -> DataFrame:
    """Return each field's first non-null value and the ``events`` count per user and ``window``.

    Fields are selected independently, so a section can combine several events. Any extra
    ``aggregates`` are computed over the bucket's events and added as columns.
    """
    sections = (_first_values(modality) for modality in modalities)
    buckets = events.groupBy(
        "user_id", F.window("event_time", f"{bucket_seconds} seconds")
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return buckets.agg(*sections, F.count("*").alias("events"), *extra_aggs)


def assemble_contexts(
    fused: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Add a context ID and creation time to fused rows. Extra columns pass through."""
    extra_cols = fused.drop(
        "user_id", "window", *(modality.name for modality in modalities)
    ).columns
    return fused.select(
        context_id(F.unix_seconds("window.start")).alias("context_id"),
        "user_id",
        processing_time().alias("created_at"),
        *(filled_section(modality) for modality in modalities),
        *extra_cols,
    )


def filled_section(modality: Modality) -> Column:
    """Return a non-null struct for the modality, with null arrays replaced by ``[]``."""
    fields = (
        (
            default_empty_array(f"{modality.name}.{name}").alias(name)
            if data_type == STRING_ARRAY
            else f"{modality.name}.{name}"
        )
        for name, data_type in modality.fields.items()
    )
    return F.struct(*fields).alias(modality.name)


def fuse_best_events(
    events: DataFrame, bucket_seconds: int, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Build contexts from a single event per section, ranked by confidence and then recency."""

    def best_section(modality: Modality) -> Column:
        sort_keys = [F.expr(EVENT_ORDER)]
        if "confidence" in modality.fields:
            sort_keys.insert(0, valid_confidence(f"{modality.name}.confidence"))
        return last_non_null(modality.name, F.struct(*sort_keys)).alias(modality.name)

    buckets = events.groupBy(
        "user_id", F.window("event_time", f"{bucket_seconds} seconds")
    )
    return assemble_contexts(
        buckets.agg(*map(best_section, modalities)), modalities
    ).drop("created_at")


def get_latest_events(
    events: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Return each user's latest event for every modality, without merging fields across events."""
    order = F.expr(EVENT_ORDER)
    latest = events.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_at"),
        *(
            last_non_null(modality.name, order).alias(modality.name)
            for modality in modalities
        ),
    )
    return latest.select("user_id", "last_event_at", *map(filled_section, modalities))


def find_conflicts(
    events: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    modalities: Sequence[Modality] = MODALITIES,
) -> DataFrame:
    """Find buckets in which a feed sent conflicting events.

    ``mixed`` is true when the fused result matches none of the source events.
    """
    bucket_start = F.timestamp_seconds(
        bucket_start_second("event_time", bucket_seconds)
    )
    bucketed = events.withColumn("bucket_start", bucket_start)
    unskewed, skewed = split_skewed_groups(bucketed, _FEED_BUCKET_KEY, ["message_id"])
    return _find_unskewed_conflicts(unskewed, modalities).unionByName(
        _find_skewed_conflicts(skewed, modalities)
    )


def _find_unskewed_conflicts(
    events: DataFrame, modalities: Sequence[Modality]
) -> DataFrame:
    """Find each bucket's conflicts in a single task. All windows share one shuffle and sort."""
    bucket_window = Window.partitionBy(*_FEED_BUCKET_KEY)
    by_content = bucket_window.orderBy(*(modality.name for modality in modalities))
    full_frame = by_content.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_frame = by_content.rangeBetween(Window.currentRow, Window.currentRow)

    candidates = events.withColumn("messages", F.count("*").over(full_frame)).filter(
        "messages > 1"
    )
    ranked = candidates.withColumns(
        {
            "message_id": F.min("message_id").over(duplicates_frame),
            # On a bucket's last row, the dense rank equals the number of distinct contents.
            "contents": F.dense_rank().over(by_content).cast("bigint"),
            "is_last": F.row_number().over(by_content) == F.col("messages"),
            "sent": _content_struct(modalities),
        }
    )
    sections = (
        _first_values(modality, within=_FEED_BUCKET_KEY) for modality in modalities
    )
    fused = ranked.select(
        *_FEED_BUCKET_KEY, "messages", "contents", "is_last", "sent", *sections
    )
    # A null user_id never matches, consistent with the join used for skewed buckets.
    matches = F.isnotnull("user_id") & (F.col("sent") == _content_struct(modalities))
    flagged = fused.withColumn("mixed", ~F.bool_or(matches).over(bucket_window))
    return flagged.filter("is_last AND contents > 1").select(
        *_FEED_BUCKET_KEY, "messages", "contents", "mixed"
    )


def _find_skewed_conflicts(
    events: DataFrame, modalities: Sequence[Modality]
) -> DataFrame:
    """Find conflicts with each bucket distributed across tasks, at the cost of three shuffles."""
    modality_names = [modality.name for modality in modalities]
    distinct_contents = checkpoint(
        events.groupBy(*_FEED_BUCKET_KEY, *modality_names).agg(
            F.count("*").alias("messages"),
            F.min("event_time").alias("event_time"),
            F.min("message_id").alias("message_id"),
        )
    )
    buckets = distinct_contents.groupBy(*_FEED_BUCKET_KEY).agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("contents"),
        *(_first_values(modality) for modality in modalities),
    )
    content = _content_struct(modalities).alias("content")
    fused = buckets.filter("contents > 1").select(
        *_FEED_BUCKET_KEY, content, "messages", "contents"
    )
    source_contents = distinct_contents.select(
        *_FEED_BUCKET_KEY, content, F.lit(True).alias("was_sent")
    )
    return fused.join(source_contents, [*_FEED_BUCKET_KEY, "content"], "left").select(
        *_FEED_BUCKET_KEY, "messages", "contents", F.isnull("was_sent").alias("mixed")
    )


def _content_struct(modalities: Sequence[Modality]) -> Column:
    # Struct equality is null-safe at the field level.
    fields = (
        f"{m.name}.{name} AS {m.name}_{name}" for m in modalities for name in m.fields
    )
    return F.expr(f"struct({', '.join(fields)})")


def _first_values(modality: Modality, within: Sequence[str] = ()) -> Column:
    """Build a struct of each field's first non-null value.

    Returns a window expression partitioned by ``within`` if given, otherwise an aggregate.
    """
    over_clause = f" OVER (PARTITION BY {', '.join(within)})" if within else ""

    def first_value_sql(name: str) -> str:
        value = f"{modality.name}.{name}"
        sort_key = f"struct(event_time, message_id, {value} AS value)"
        return f"(min(if({value} IS NOT NULL, {sort_key}, NULL)){over_clause}).value AS {name}"

    return F.expr(
        f"struct({', '.join(map(first_value_sql, modality.fields))}) AS {modality.name}"
    )
