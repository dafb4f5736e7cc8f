"""Sessionization and range window aggregates over integer epoch seconds.

Time granularity bounds the group sizes. Rows are first reduced to one per key and time bucket,
so a key with a billion events in a day is no larger than one with a few thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName
from senseweave.functions.time import DAY, bucket_floor


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` seconds apart.

    A span runs from ``first_second`` to ``last_second``. ``aggregates`` maps additional columns to
    their aggregate functions. These must support re-aggregating their own results, as ``sum`` and
    ``max`` do, so merged spans can be merged again with new ones.
    """
    agg_exprs = [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
    ]
    buckets_df = spans_df.groupBy(*keys, span_cell("first_second", max_gap)).agg(
        *agg_exprs
    )

    window = Window.partitionBy(*keys).orderBy("first_second")
    max_prior_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = buckets_df.withColumn(
        "_opens", F.col("first_second") - max_prior_end > max_gap
    ).withColumn("_session", F.count_if("_opens").over(window))
    return sessionized_df.groupBy(*keys, "_session").agg(*agg_exprs).drop("_session")


def span_cell(second: ColumnOrName, max_gap: int) -> Column:
    """Floor ``second`` to a bucket narrow enough that all spans starting in it share a session."""
    return bucket_floor(second, max_gap + 1).alias("cell")


def with_range_aggregates(
    rows: DataFrame, keys: Sequence[str], start: int, end: int, **aggregates: Column
) -> DataFrame:
    """Add aggregates over a key's rows at offsets of ``start`` to ``end`` seconds, both inclusive.

    ``rows`` has at most one row per key and ``second``. Windows are partitioned by key and day,
    and rows near midnight are replicated into the adjacent day's partition.
    """
    second = F.col("second")
    first_day = bucket_floor(second - max(end, 0), DAY)
    last_day = bucket_floor(second - min(start, 0), DAY)
    frame = Window.partitionBy(*keys, "_day").orderBy("second").rangeBetween(start, end)
    return (
        rows.withColumn("_day", F.explode(F.sequence(first_day, last_day, F.lit(DAY))))
        .withColumns(
            {name: aggregate.over(frame) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_day") == bucket_floor(second, DAY))
        .drop("_day")
    )
