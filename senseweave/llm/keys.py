"""Skew-resistant grouped computations that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SAMPLE_ONE_IN = 64
_MAX_HOT_KEYS = 50_000
_RANGES_PER_PARTITION = 4


def find_duplicate_keys(
    df: DataFrame, extract_entries: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find entries whose ``key`` also occurs under another ``id``, using one shuffle.

    ``extract_entries`` maps ``df`` to keyed entries; both must have an ``id`` column. The added
    ``is_first`` column flags the entries with the lowest id for their key.

    Hot keys are detected from a sample, along with each key's lowest sampled id (``witness``).
    An entry with a higher id is a known duplicate, so it can be salted to any partition. The
    result doesn't depend on the sample.
    """
    sample = extract_entries(df.filter(F.pmod(F.xxhash64("id"), _SAMPLE_ONE_IN) == 0))
    key_stats = sample.groupBy("key").agg(
        F.min("id").alias("witness"),
        F.max("id").alias("last"),
        F.count("*").alias("entries"),
    )
    hot_keys = (
        key_stats.filter("witness < last")
        .orderBy(F.desc("entries"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    entries = extract_entries(df)
    salted = entries.join(
        F.broadcast(hot_keys.select("key", "witness")), "key", "left"
    ).withColumn("salt", F.expr("if(id > witness, hash(id), NULL)"))
    key_window = Window.partitionBy("key", "salt")
    with_id_range = salted.withColumns(
        {"first": F.min("id").over(key_window), "last": F.max("id").over(key_window)}
    )
    return with_id_range.filter("first < last OR witness IS NOT NULL").select(
        *entries.columns, F.expr("salt IS NULL AND id = first AS is_first")
    )


def with_prefix_sums(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each ``group_col`` group.

    Rows are ordered by ``key``, a 64-bit hash. Its leading bits split each group into even ranges
    without sampling, so a retried task sees the same rows. Each range is sorted independently, and
    only a group's range totals are combined in a single task. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    bucketed = df.withColumns(
        {
            "_group": F.struct(group_col),
            "_range": F.shiftright("key", 64 - range_bits),
            "_value": value,
        }
    )

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_value").over(running_window) - F.col("_value")

    range_totals = bucketed.groupBy("_group", "_range").agg(
        F.sum("_value").alias("_value")
    )
    offset = sum_preceding(Window.partitionBy("_group").orderBy("_range"))
    range_offsets = range_totals.select("_group", "_range", offset.alias("_offset"))
    local_sum = sum_preceding(
        Window.partitionBy("_group", "_range").orderBy("key", *df.columns)
    )
    return bucketed.join(range_offsets, ["_group", "_range"]).select(
        *df.columns, (F.col("_offset") + local_sum).alias("before")
    )
