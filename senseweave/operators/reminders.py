"""Rule-based reminders for missing items, late arrivals and hydration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.text import is_filled, item_set
from senseweave.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    bucket_floor,
    context_id,
    parse_event_time,
)
from senseweave.operators.contexts import current_contexts
from senseweave.primitives.asof import as_of_join

MIN_ABSENCE_CONFIDENCE = 0.5
LATE_CHECK_SECONDS = 10 * MINUTE
MAX_POSITION_AGE_SECONDS = 30 * MINUTE
DRINK_OBJECTS = ("water bottle", "cup")
DRINK_KEYWORDS = ("water",)


def find_missing_items(
    situations: DataFrame, min_confidence: float = MIN_ABSENCE_CONFIDENCE
) -> DataFrame:
    """Find items a user is leaving home without, with their last known time and location."""
    entries = situations.select(
        "situation_id",
        "user_id",
        parse_event_time("timestamp_end").alias("at"),
        F.expr("intent.type AS intent"),
        F.expr("state.location.value AS location"),
        F.explode("objects").alias("item", "entry"),
    ).filter("at IS NOT NULL")
    absent_items = (
        entries.filter("intent = 'leaving_home' AND lower(entry.present) = 'false'")
        .filter(F.col("entry.confidence").between(min_confidence, 1))
        .select("situation_id", "item", "user_id", "entry.confidence", "at")
        .distinct()
    )
    present_items = entries.filter("lower(entry.present) = 'true'").drop(
        "intent", "entry"
    )
    joined = as_of_join(
        absent_items,
        present_items,
        ["user_id", "item"],
        row_time="at",
        row_id="situation_id",
        fact_time="at",
        fact_id="situation_id",
        name="seen",
        strict=True,
    )
    return joined.selectExpr(
        *absent_items.drop("at").columns,
        "seen.at AS last_present_at",
        "seen.location AS last_location",
    )


def find_late_risks(
    calendar: DataFrame,
    fixes: DataFrame,
    lead_seconds: int = LATE_CHECK_SECONDS,
    within_seconds: int = MAX_POSITION_AGE_SECONDS,
) -> DataFrame:
    """Find appointments whose user was last located elsewhere ``lead_seconds`` before the start."""
    appointments = calendar.filter(
        is_filled("place_label") & F.isnotnull("starts_at")
    ).selectExpr(
        "entry_id",
        "user_id",
        f"timestamp_micros(unix_micros(starts_at) - {lead_seconds} * 1000000L) AS checked_at",
        "place_label AS expected_place",
        "urgency",
    )
    labelled_fixes = fixes.filter(is_filled("place_label"))
    joined = as_of_join(
        appointments,
        labelled_fixes.select("user_id", "fix_id", "captured_at", "place_label"),
        ["user_id"],
        row_time="checked_at",
        row_id="entry_id",
        fact_time="captured_at",
        fact_id="fix_id",
        name="fix",
        within_seconds=within_seconds,
    )
    return joined.filter("lower(fix.place_label) != lower(expected_place)").selectExpr(
        *appointments.columns, "fix.fix_id", "fix.place_label AS current_place"
    )


def build_hydration_reminders(
    updates: DataFrame, interval_seconds: int = HOUR
) -> DataFrame:
    """Emit a reminder after ``interval_seconds`` without a drink or reminder, resetting daily.

    A user has at most one context per second, so each day can be aggregated as a bounded array.
    """
    contexts = current_contexts(updates, "vision.objects", "audio.keywords")
    has_drink_object = F.arrays_overlap(item_set("objects"), F.lit(list(DRINK_OBJECTS)))
    has_drink_keyword = F.arrays_overlap(
        item_set("keywords"), F.lit(list(DRINK_KEYWORDS))
    )
    event_struct = F.struct(
        "second", (has_drink_object | has_drink_keyword).alias("drink")
    )
    daily_events = contexts.groupBy("user_id", bucket_floor("second", DAY)).agg(
        F.sort_array(F.collect_list(event_struct)).alias("moments")
    )

    def build_state(
        timer_start: Column, last_drink: Column, reminders: Column
    ) -> Column:
        return F.struct(
            timer_start.alias("clock"),
            last_drink.alias("drank"),
            reminders.alias("reminders"),
        )

    def update_state(state: Column, event: Column) -> Column:
        second = event["second"]
        last_drink = state["drank"]
        reminders = state["reminders"]
        appended = F.array_append(
            reminders, F.struct(second.alias("at"), last_drink.alias("drank"))
        )
        return (
            F.when(event["drink"], build_state(second, second, reminders))
            .when(
                second - state["clock"] >= interval_seconds,
                build_state(second, last_drink, appended),
            )
            .otherwise(state)
        )

    initial_state = build_state(
        F.expr("moments[0].second"),
        F.expr("bigint(NULL)"),
        F.expr("CAST(array() AS ARRAY<STRUCT<at BIGINT, drank BIGINT>>)"),
    )
    reminder_rows = daily_events.select(
        "user_id",
        F.inline(F.aggregate("moments", initial_state, update_state)["reminders"]),
    )
    return reminder_rows.select(
        "user_id",
        context_id("at").alias("context_id"),
        F.timestamp_seconds("at").alias("reminded_at"),
        F.timestamp_seconds("drank").alias("last_drink_at"),
    )
