"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    With ``withColumn``, predicate pushdown moves a later filter below the projection and
    duplicates the whole expression. The output of a single-row generator is never inlined that way.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def scan_array(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the accumulated state after each element of a short array."""

    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    return F.aggregate(items, F.array(initial), append_state)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(*(F.when(condition, name) for name, condition in checks.items()))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the first non-null ``value``, ordered by ``order_by``."""
    return F.min_by(value, F.when(F.isnotnull(value), as_column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null ``value``, ordered by ``order_by``."""
    return F.max_by(value, F.when(F.isnotnull(value), as_column(order_by)))
