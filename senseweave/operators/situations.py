"""Build and flatten situations: a user's state over a few minutes, input to the decision stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import last_non_null
from senseweave.functions.numbers import finite
from senseweave.functions.text import item_set
from senseweave.functions.time import MINUTE, format_event_time, seconds_between
from senseweave.primitives.asof import as_of_join
from senseweave.schemas import TRACKED_ITEMS

# The nested field path of each feature in a situation, in the decision model's input order.
FEATURES = {
    "location": "state.location.value",
    "activity": "state.activity.value",
    "activity_confidence": "state.activity.confidence",
    "keys_present": "objects.keys.present",
    "keys_confidence": "objects.keys.confidence",
    "bag_present": "objects.bag.present",
    "bag_confidence": "objects.bag.confidence",
    "intent": "intent.type",
    "intent_confidence": "intent.confidence",
    "calendar_event": "constraints.calendar_event",
    "time_to_event_min": "constraints.time_to_event_min",
    "urgency": "constraints.urgency",
    "video_summary": "signals.video_summary",
    "audio_summary": "signals.audio_summary",
}
DECISION_PROMPT = (
    "Given this context, should the assistant act now? Answer with JSON only."
)
# Ids derived from contexts are only guaranteed to be unique per user.
SITUATION_KEY = ("situation_id", "user_id")

WINDOW_SECONDS = 5 * MINUTE
LOOK_AHEAD_SECONDS = 120 * MINUTE

# The context fields required by :func:`aggregate_context_windows`.
CONTEXT_FIELDS = (
    "vision.timestamp IS NOT NULL AS has_vision",
    "vision.objects",
    "vision.scene_description",
    "audio.transcript",
    "location.place_label",
)
# The features that can be derived from contexts and the calendar. The others stay null.
DERIVED_FEATURES = (
    "location",
    "keys_present",
    "bag_present",
    "calendar_event",
    "time_to_event_min",
    "urgency",
    "video_summary",
    "audio_summary",
)


def extract_features(situations: DataFrame) -> DataFrame:
    """Select each row's key, ``timestamp_end`` and 14 features. Missing nested fields are null."""
    feature_exprs = (f"{path} AS {name}" for name, path in FEATURES.items())
    return situations.selectExpr(*SITUATION_KEY, "timestamp_end", *feature_exprs)


def flatten(situations: DataFrame) -> DataFrame:
    """Apply :func:`extract_features` and deduplicate on the situation key."""
    return extract_features(situations).dropDuplicates(list(SITUATION_KEY))


def decision_request() -> Column:
    """Build the struct sent to the decision model as JSON for a flattened situation."""
    context = F.struct(*_json_safe_features()).alias("context")
    return F.struct(context, F.lit(DECISION_PROMPT).alias("instruction"))


def known_features() -> Column:
    """Count the non-null request features of a flattened situation."""
    non_null_flags = F.array(*map(F.isnotnull, _json_safe_features()))
    return F.size(F.array_remove(non_null_flags, False))


def aggregate_context_windows(
    contexts: DataFrame, time_col: Column, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate contexts by user and ``window`` into the latest signals and item presence flags.

    ``contexts`` must have ``second`` and the ``CONTEXT_FIELDS``. ``time_col`` assigns each row to
    a window; for streaming input, pass the context's own window, which carries the watermark.
    """

    def aggregate_presence(item: str) -> Column:
        has_item = F.bool_or(F.array_contains("objects", item))
        has_vision = F.bool_or("has_vision")
        return (
            F.when(has_item, "true").when(has_vision, "false").alias(f"{item}_present")
        )

    windows = contexts.withColumn("objects", item_set("objects")).groupBy(
        "user_id", F.window(time_col, f"{window_seconds} seconds")
    )
    return windows.agg(
        last_non_null("place_label", "second").alias("location"),
        *map(aggregate_presence, TRACKED_ITEMS),
        last_non_null("scene_description", "second").alias("video_summary"),
        last_non_null("transcript", "second").alias("audio_summary"),
    )


def derived_situation_id(start_second: Column) -> Column:
    """Derive a situation id from the user id and the window start time."""
    return F.xxhash64("user_id").bitwiseXOR(start_second)


def build_situations(
    windows: DataFrame,
    calendar: DataFrame,
    look_ahead_seconds: int = LOOK_AHEAD_SECONDS,
) -> DataFrame:
    """Build nested situations from aggregated windows, joined to the user's next appointment."""
    start = F.unix_seconds("window.start")
    end = F.unix_seconds("window.end")
    timestamped = windows.withColumns(
        {
            "situation_id": derived_situation_id(start),
            "ends": F.col("window.end"),
            "timestamp_start": format_event_time(start),
            "timestamp_end": format_event_time(end),
        }
    )
    joined = as_of_join(
        timestamped.drop("window"),
        calendar.select(
            "user_id", "entry_id", "starts_at", "calendar_event", "urgency"
        ),
        ["user_id"],
        row_time="ends",
        row_id="situation_id",
        fact_time="starts_at",
        fact_id="entry_id",
        name="next",
        within_seconds=look_ahead_seconds,
        forward=True,
    )
    minutes_to_event = F.floor(seconds_between("ends", "next.starts_at") / MINUTE).cast(
        "int"
    )

    def with_null_confidence(field: str, value: str) -> str:
        return f"struct(string({value}) AS {field}, double(NULL) AS confidence)"

    items_sql = ", ".join(
        f"'{i}', {with_null_confidence('present', f'{i}_present')}"
        for i in TRACKED_ITEMS
    )
    return joined.withColumn("time_to_event_min", minutes_to_event).selectExpr(
        "situation_id",
        "user_id",
        "timestamp_start",
        "timestamp_end",
        f"struct({with_null_confidence('value', 'location')} AS location, "
        f"{with_null_confidence('value', 'NULL')} AS activity) AS state",
        f"map_filter(map({items_sql}), (item, entry) -> entry.present IS NOT NULL) AS objects",
        f"{with_null_confidence('type', 'NULL')} AS intent",
        "struct(next.calendar_event, time_to_event_min, next.urgency) AS constraints",
        "struct(video_summary, audio_summary, location) AS signals",
    )


def _json_safe_features() -> list[Column]:
    return [
        finite(name).alias(name) if name.endswith("confidence") else F.col(name)
        for name in FEATURES
    ]
