"""Helpers for numeric validation, confidence scores and urgency ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, as_column
from senseweave.schemas import URGENCIES

_DECIMAL = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def is_decimal_text(text: ColumnOrName) -> Column:
    """Check that a string is a decimal number. Unlike a cast, this rejects ``NaN`` and ``1f``."""
    return as_column(text).rlike(_DECIMAL)


def clamp_confidence(value: ColumnOrName) -> Column:
    """Clamp a value to [0, 1], returning null for null or NaN."""
    return F.when(~F.isnan(value) & F.isnotnull(value), _clamp(value))


def valid_confidence(value: ColumnOrName) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    value = as_column(value)
    return F.when(value.between(0, 1), value)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and +/-Infinity with null, since JSON can't represent them."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def urgency_rank(urgency: ColumnOrName) -> Column:
    """Map an urgency to its rank, from 1 (LOW) to 4 (CRITICAL), or 0 for any other string."""
    return F.array_position(F.lit(list(URGENCIES)), as_column(urgency)).cast("int")


def urgency_name(rank: ColumnOrName) -> Column:
    """Map a rank to its urgency name; the inverse of :func:`urgency_rank`."""
    return F.try_element_at(F.lit(list(URGENCIES)), rank)


def _clamp(value: ColumnOrName) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))
