"""Training examples: a key, a ``label``, a ``held_out`` flag and a list of feature ``tokens``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName
from senseweave.functions.numbers import valid_confidence
from senseweave.functions.text import item_set, words
from senseweave.functions.time import MINUTE, parse_event_time
from senseweave.operators.contexts import current_contexts
from senseweave.schemas import STRING_ARRAY

# Hold out one time block in every five. Rows close in time are correlated, so a random split
# would leak training data and inflate evaluation metrics.
BLOCK_SECONDS = 5 * MINUTE
BLOCKS_PER_CYCLE = 5

_APPOINTMENT_BUCKETS_MINUTES = (0, 5, 10, 15, 20, 30, 45, 60)
_DECISION_FEATURE_CROSSES = (
    ("location",),
    ("activity",),
    ("intent",),
    ("urgency",),
    ("due",),
    ("intent", "keys"),
    ("intent", "bag"),
    ("intent", "keys", "keys_sure"),
    ("intent", "bag", "bag_sure"),
    ("due", "location"),
    ("soon", "urgency"),
    ("soon", "location", "calendar_event"),
)


def is_held_out(epoch_seconds: ColumnOrName) -> Column:
    """Return whether a timestamp falls in a holdout block. Null timestamps are not held out."""
    cycle_offset = F.pmod(epoch_seconds, BLOCK_SECONDS * BLOCKS_PER_CYCLE)
    return F.coalesce(cycle_offset < BLOCK_SECONDS, F.lit(False)).alias("held_out")


def build_decision_examples(decisions: DataFrame) -> DataFrame:
    """Build examples to predict ``should_act`` from situation features and feature crosses."""
    bounds = F.lit(list(_APPOINTMENT_BUCKETS_MINUTES))
    bucketed = decisions.withColumns(
        {
            "keys": F.lower("keys_present"),
            "bag": F.lower("bag_present"),
            "keys_sure": valid_confidence("keys_confidence") >= 0.5,
            "bag_sure": valid_confidence("bag_confidence") >= 0.5,
            "due": F.get(
                F.filter(bounds, lambda bound: F.col("time_to_event_min") < bound), 0
            ),
            "soon": F.expr("time_to_event_min BETWEEN 0 AND 30"),
        }
    )
    hashes = (
        F.xxhash64(F.lit("+".join(cols)), *cols) for cols in _DECISION_FEATURE_CROSSES
    )
    cross_tokens = F.array(*hashes).cast(STRING_ARRAY)
    return bucketed.select(
        "situation_id",
        is_held_out(F.unix_seconds(parse_event_time("timestamp_end"))),
        F.col("should_act").alias("label"),
        F.concat(cross_tokens, _distinct_words("video_summary", "audio_summary")).alias(
            "tokens"
        ),
    )


def build_activity_examples(flat_situations: DataFrame) -> DataFrame:
    """Build examples to predict the activity from the words in the video and audio summaries."""
    return flat_situations.select(
        "situation_id",
        is_held_out(F.unix_seconds(parse_event_time("timestamp_end"))),
        F.col("activity").alias("label"),
        _distinct_words("video_summary", "audio_summary").alias("tokens"),
    )


def build_zone_examples(updates: DataFrame) -> DataFrame:
    """Build examples to predict the zone type from each current context's objects and keywords.

    Contexts with neither are dropped.
    """
    contexts = current_contexts(
        updates, "vision.objects", "audio.keywords", "location.zone_type"
    )
    return contexts.select(
        "user_id",
        "context_id",
        is_held_out("second"),
        F.col("zone_type").alias("label"),
        F.array_union(item_set("objects"), item_set("keywords")).alias("tokens"),
    ).filter("size(tokens) > 0")


def build_triage_examples(clip_verdicts: DataFrame) -> DataFrame:
    """Build examples to predict whether a clip raised an alert from its transcript's words."""
    return clip_verdicts.filter("transcript IS NOT NULL").select(
        "file_id",
        is_held_out(F.unix_seconds("modified_at")),
        F.col("alert").alias("label"),
        _distinct_words("transcript").alias("tokens"),
    )


def _distinct_words(*text_cols: str) -> Column:
    return F.array_distinct(words(F.concat_ws(" ", *text_cols)))
