"""Helpers for event times, buckets and context ids, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, as_column
from senseweave.schemas import BUCKET_SECONDS

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_CONTEXT_ID = r"\Actx_[0-9]{12}\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse a UTC ``yyyy-MM-ddTHH:mm:ss`` string to a timestamp; null if invalid or before 1970."""
    text = as_column(text)
    timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIME_TEXT) & (text >= "1970"), timestamp)


def format_event_time(second: ColumnOrName) -> Column:
    """Format epoch seconds as a UTC ``yyyy-MM-ddTHH:mm:ss`` string."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", second, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))


def processing_time() -> Column:
    """Return the current query or micro-batch timestamp as a UTC string."""
    return format_event_time(F.unix_seconds(F.current_timestamp()))


def bucket_floor(second: ColumnOrName, width: int = BUCKET_SECONDS) -> Column:
    """Round epoch seconds down to the start of their epoch-aligned bucket."""
    return as_column(second) - F.pmod(second, width)


def bucket_start_second(timestamp: ColumnOrName, width: int = BUCKET_SECONDS) -> Column:
    """Return the start of a timestamp's epoch-aligned bucket, in epoch seconds."""
    return bucket_floor(F.unix_seconds(timestamp), width)


def next_boundary(timestamp: ColumnOrName, width: int = BUCKET_SECONDS) -> Column:
    """Return the first bucket boundary strictly after a timestamp, in epoch seconds."""
    return bucket_start_second(timestamp, width) + width


def utc_date(second: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(second) / DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps, in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def context_id(second: ColumnOrName) -> Column:
    """Build a context id from its bucket's start time in epoch seconds."""
    return F.concat(F.lit("ctx_"), F.lpad(as_column(second).cast("string"), 12, "0"))


def is_context_id(text: ColumnOrName) -> Column:
    """Check that a string is exactly ``ctx_`` plus twelve digits. Null input returns null."""
    return as_column(text).rlike(_CONTEXT_ID)


def context_second(text: ColumnOrName) -> Column:
    """Extract the epoch seconds from a well-formed context id."""
    return F.substring(text, 5, 12).try_cast("bigint")
