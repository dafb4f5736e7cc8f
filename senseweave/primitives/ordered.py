"""Skew-tolerant running aggregates over ordered groups.

A plain window sends a whole group to one task. This module uses a small sample to detect oversized
groups and splits each into slices of consecutive rows. Windows run per slice, and one summary row
per slice propagates the running values across slice boundaries. Sampling affects only the
boundaries, never the result. If no group is oversized, the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from senseweave.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
    last_non_null,
)
from senseweave.primitives.joins import with_group_totals
from senseweave.sources.storage import checkpoint

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.senseweave.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

# Beyond this many boundaries, slices grow instead. This bounds all data collected or broadcast here.
MAX_CUTS = 16_384
_SAMPLES_PER_SLICE = 8
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate and the function that combines a slice's value with earlier slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool
    depends_on_order: bool = False


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows matching ``condition`` through the current row; defaults to the row number."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return RunningAggregate(
        increment,
        F.sum,
        lambda count, offset: count + F.zeroifnull(offset),
        inclusive=True,
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the running maximum over the preceding rows, excluding the current row."""
    return RunningAggregate(as_column(value), F.max, F.greatest, inclusive=False)


def latest(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        inclusive,
        depends_on_order=True,
    )


def previous_row(*columns: ColumnOrName) -> RunningAggregate:
    """Return a struct of the previous row's columns, or null on a group's first row."""
    return latest(F.struct(*columns), inclusive=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which should be unique within a group.

    ``rows`` has the extra column ``_slice``, which is 0 for groups that weren't split.
    ``cut_groups`` lists the slice numbers of each split group, in order.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut_groups: Sequence[range]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Eagerly sample ``rows`` and split groups larger than ``spark.senseweave.sliceRows``."""
        position = F.struct(
            F.struct(*keys).alias("key"), F.struct(*order).alias("order")
        )
        positions_df = rows.select(position.alias("position"))
        boundaries = _find_slice_boundaries(positions_df).collect()
        if not boundaries:
            return cls(rows.withColumn(SLICE, F.lit(0)), keys, order, ())

        slice_starts = [start for group in boundaries for start in group.starts]
        sliced_df = _with_slice_number(
            rows, position, slice_starts, positions_df.schema[0].dataType
        )
        offsets = accumulate((len(group.starts) for group in boundaries), initial=1)
        # Checkpoint because each scan reads split groups twice: for windows and for summaries.
        return cls(
            checkpoint(sliced_df),
            keys,
            order,
            [range(*bounds) for bounds in pairwise(offsets)],
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation, which must preserve the key, order and slice columns."""
        return replace(self, rows=func(self.rows))

    def scan(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns. Successive scans share one shuffle and one sort."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

        def aggregate_within_slice(agg: RunningAggregate) -> Column:
            frame = slice_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
            return agg.aggregate(agg.value).over(frame)

        rows = self.rows.withColumns(
            {name: aggregate_within_slice(agg) for name, agg in columns.items()}
        )
        if self.cut_groups:
            combined_columns = {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in columns.items()
            }
            prefix_df = F.broadcast(self._carried_into_slices(columns))
            rows = (
                rows.join(prefix_df, SLICE, "left")
                .withColumns(combined_columns)
                .drop("_carried")
            )
        return replace(self, rows=rows)

    def with_totals(
        self, extra_keys: Sequence[str], **aggregates: Column
    ) -> OrderedGroups:
        """Add aggregates over all rows with the same group keys and ``extra_keys``."""
        keys = [*self.keys, *extra_keys]
        if self.cut_groups:
            rows = with_group_totals(
                checkpoint(self.rows), keys, self.order, **aggregates
            )
        else:
            window = Window.partitionBy(*keys)
            rows = self.rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        return replace(self, rows=rows)

    def result(self) -> DataFrame:
        """Return the rows without the slice column."""
        return self.rows.drop(SLICE)

    def _carried_into_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return the running values at the start of each slice (at most ``2 * MAX_CUTS`` rows)."""

        def summarize_slice(agg: RunningAggregate) -> Column:
            if agg.depends_on_order:
                return last_non_null(agg.value, F.struct(*self.order))
            return agg.aggregate(agg.value)

        slices = self.rows.filter(F.col(SLICE) > 0).groupBy(*self.keys, SLICE)
        summaries_df = slices.agg(
            *(summarize_slice(agg).alias(name) for name, agg in columns.items())
        )
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_columns = (
            agg.aggregate(F.col(name)).over(preceding_frame).alias(name)
            for name, agg in columns.items()
        )
        return summaries_df.select(SLICE, F.struct(*prefix_columns).alias("_carried"))


def _find_slice_boundaries(positions_df: DataFrame) -> DataFrame:
    """Return one row per oversized group, in key order, with the start of each slice as JSON."""
    setting = positions_df.sparkSession.conf.get(
        SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
    )
    rows_per_slice = int(setting)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # Hash-based sampling lets Spark push the filter below joins and aggregations, down to the scan.
    sample_df = (
        positions_df.withColumn(
            "draw", F.expr("shiftrightunsigned(xxhash64(position.order), 2)")
        )
        .filter(F.col("draw") < 2**62 * samples_per_slice // rows_per_slice)
        .orderBy("draw")
        .limit(MAX_CUTS * samples_per_slice)
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY position.key ORDER BY position.order)"
    )
    boundaries_df = sample_df.withColumn("rank", rank).filter(
        f"pmod(rank, {samples_per_slice}) = 0"
    )
    groups_df = boundaries_df.groupBy("position.key").agg(
        F.collect_list("position.order").alias("cuts")
    )
    # A null order sorts before every row, so it marks the start of a group's first slice.
    slice_starts = F.transform(
        F.expr("array_prepend(sort_array(cuts), NULL)"),
        lambda order: F.to_json(
            F.struct("key", order.alias("order")), _JSON_TIMESTAMP_OPTIONS
        ),
    )
    return groups_df.orderBy("key").select(slice_starts.alias("starts"))


def _with_slice_number(
    rows: DataFrame, position: Column, slice_starts: Sequence[str], kind: DataType
) -> DataFrame:
    """Assign each row the last slice starting at or before it, or 0 if that is in another group.

    The binary search is unrolled into one projection per iteration so that Spark compiles it.
    """

    def to_array_literal(entries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(entries)}]"), ArrayType(kind), _JSON_TIMESTAMP_OPTIONS
        )

    offset = F.col("_passed")
    search_df = rows.withColumn("_passed", F.lit(0))
    for power in reversed(range(len(slice_starts).bit_length())):
        stride = 1 << power
        pivot = F.get(
            to_array_literal(slice_starts[stride - 1 :: 2 * stride]),
            F.shiftright(offset, power + 1),
        )
        step = F.when(pivot <= position, stride).otherwise(0)
        search_df = search_df.withColumn("_passed", offset + step)
    is_same_group = (
        F.get(to_array_literal(slice_starts)["key"], offset - 1) == position["key"]
    )
    return with_columns_evaluated_once(
        search_df, **{SLICE: F.when(is_same_group, offset).otherwise(0)}
    ).drop("_passed")
