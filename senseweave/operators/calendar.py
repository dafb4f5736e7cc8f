"""Appointment attendance and free calendar slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.text import is_filled
from senseweave.functions.time import DAY, MINUTE, bucket_start_second, seconds_between
from senseweave.primitives.ordered import (
    OrderedGroups,
    latest,
    max_before,
    running_count,
)

MIN_SLOT_MINUTES = 30


def compute_attendance(calendar: DataFrame, fixes: DataFrame) -> DataFrame:
    """Determine each appointment's attendance from the labelled location fixes in its time range.

    Avoids joining entries to fixes. Each user has one track for all fixes and one per place.
    A reverse chronological scan of each track keeps a running count of fixes, and an entry's fix
    count is the count at its start minus the count at its end. Overlapping entries therefore add
    no extra cost.
    """
    timeline = _union_fixes_and_bounds(calendar, fixes)
    is_fix = F.expr("NOT is_bound")
    counts = OrderedGroups.of(
        timeline, ["user_id", "track"], ["backwards", "is_bound", "id"]
    ).scan(
        to_come=running_count(is_fix), next_fix_at=latest(F.when(is_fix, F.col("at")))
    )

    def count_fixes(track_filter: str, alias: str) -> Column:
        return F.expr(f"sum(sign * to_come) FILTER (WHERE {track_filter}) AS {alias}")

    by_entry = (
        counts.result()
        .filter("is_bound")
        .groupBy(F.col("id").alias("entry_id"), "user_id")
    )
    entry_stats = by_entry.agg(
        count_fixes("track = ''", "fixes"),
        count_fixes("track != ''", "fixes_at_place"),
        F.expr(
            "max(next_fix_at) FILTER (WHERE track != '' AND sign = 1) AS first_seen_at"
        ),
    )
    status_sql = """CASE WHEN fixes = 0 THEN 'unknown'
                     WHEN 2 * fixes_at_place >= fixes THEN 'attended'
                     ELSE 'missed' END"""
    return entry_stats.withColumns(
        {
            "first_seen_at": F.expr("if(fixes_at_place > 0, first_seen_at, NULL)"),
            "status": F.expr(status_sql),
        }
    )


def free_slots(calendar: DataFrame, min_minutes: int = MIN_SLOT_MINUTES) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between a user's busy periods within one UTC day."""
    entries = calendar.filter("ends_at > starts_at")
    entries_by_user = OrderedGroups.of(entries, ["user_id"], ["starts_at", "entry_id"])
    gaps = entries_by_user.scan(free_from=max_before("ends_at")).result()
    minutes = F.floor(seconds_between("free_from", "starts_at") / MINUTE)
    same_day = bucket_start_second("free_from", DAY) == bucket_start_second(
        "starts_at", DAY
    )
    return gaps.filter(same_day & (minutes >= min_minutes)).select(
        "user_id",
        "free_from",
        F.col("starts_at").alias("free_until"),
        minutes.alias("free_minutes"),
    )


def _union_fixes_and_bounds(calendar: DataFrame, fixes: DataFrame) -> DataFrame:
    """Union fixes (``sign`` 0) with appointment starts (1) and ends (-1).

    Each row is emitted twice: on the all-places track ``""`` and on the track for its place.
    """
    tracks = F.explode(F.array(F.lit(""), F.lower("place_label"))).alias("track")
    valid_fixes = (
        fixes.filter(is_filled("place_label") & F.isnotnull("captured_at"))
        .selectExpr(
            "user_id", "place_label", "captured_at AS at", "fix_id AS id", "0 AS sign"
        )
        .distinct()
    )
    bounds = calendar.filter(
        is_filled("place_label") & F.expr("ends_at > starts_at")
    ).selectExpr(
        "user_id",
        "place_label",
        "entry_id AS id",
        "stack(2, starts_at, 1, ends_at, -1) AS (at, sign)",
    )
    return valid_fixes.unionByName(bounds).select(
        "*",
        tracks,
        F.expr("-unix_micros(at) AS backwards"),
        F.expr("sign != 0 AS is_bound"),
    )
