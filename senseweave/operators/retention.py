"""Resolve the timestamp and user of each stored row to enforce a retention period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.time import context_second, is_context_id, parse_event_time
from senseweave.primitives.joins import lookup

UNKNOWN_USER = "unknown"


def _context_time() -> Column:
    return F.when(
        is_context_id("context_id"), F.timestamp_seconds(context_second("context_id"))
    )


def _start_time() -> Column:
    return parse_event_time("timestamp_start")


_ROW_TIME_BY_TABLE: dict[str, Callable[[], Column]] = {
    "context_updates": _context_time,
    "gps_fixes": lambda: F.col("captured_at"),
    "media_files": lambda: F.col("modified_at"),
    "situations": _start_time,
    "window_replies": _start_time,
    "question_replies": _context_time,
    "minutes_replies": _context_time,
}
# Reply tables that inherit their timestamp from a parent row, mapped to (parent table, join key).
_PARENT_TABLES = {
    "media_replies": ("media_files", "file_id"),
    "decision_replies": ("situations", "situation_id"),
}
HISTORY_TABLES = (*_ROW_TIME_BY_TABLE, *_PARENT_TABLES)


def read_with_row_time(read_table: Callable[[str], DataFrame], table: str) -> DataFrame:
    """Read a table with ``user_id`` and ``row_time``, which is null for undated rows."""
    if table in _ROW_TIME_BY_TABLE:
        return read_table(table).withColumn("row_time", _ROW_TIME_BY_TABLE[table]())
    parent_table, join_key = _PARENT_TABLES[table]
    parents = (
        read_with_row_time(read_table, parent_table)
        .select(join_key, "user_id", "row_time")
        .distinct()
    )
    return lookup(read_table(table), parents, [join_key], ["reply_id"]).fillna(
        UNKNOWN_USER, "user_id"
    )


def summarize_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each user's removed, kept and undated row counts and oldest retained timestamp."""
    original = before.selectExpr("user_id", "false AS is_kept")
    retained = after.selectExpr("user_id", "true AS is_kept", "row_time")
    grouped = original.unionByName(retained, allowMissingColumns=True).groupBy(
        "user_id"
    )
    return grouped.agg(
        F.expr("count_if(NOT is_kept) - count_if(is_kept) AS removed"),
        F.expr("count_if(is_kept) AS kept"),
        F.expr("count_if(is_kept AND row_time IS NULL) AS undated"),
        F.min("row_time").alias("oldest_kept_at"),
    )
