"""As-of join: match each row to the nearest earlier or later fact with the same join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.time import seconds_between
from senseweave.primitives.ordered import OrderedGroups, latest


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    row_id: str,
    fact_time: str,
    fact_id: str,
    name: str,
    within_seconds: int | None = None,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the latest fact at or before each row's time as the struct ``name``, null if none.

    Timestamp ties are broken by the highest ``fact_id``. ``forward`` instead matches the earliest
    fact at or after the row, breaking ties by the lowest ID. ``strict`` excludes exact timestamp
    matches, and ``within_seconds`` sets the maximum time difference (inclusive).

    Both sides are unioned into one timeline per key, so no candidate pairs are generated and the
    cost doesn't depend on how many facts lie near a row. ``row_id`` lets the timeline be split
    between rows with the same timestamp.
    """
    direction = -1 if forward else 1
    tie_breaker = F.min_by if forward else F.max_by
    fact_struct = F.struct(*(column for column in facts.columns if column not in keys))
    deduplicated_facts = (
        facts.filter(F.isnotnull(fact_time))
        .groupBy(*keys, (F.unix_micros(fact_time) * direction).alias("_position"))
        .agg(tie_breaker(fact_struct, fact_id).alias(name))
        .withColumn("_turn", F.lit(0))
    )
    probe_rows = rows.withColumns(
        {
            "_position": F.unix_micros(row_time) * direction,
            "_turn": F.lit(-1 if strict else 1),
        }
    )
    timeline = probe_rows.unionByName(deduplicated_facts, allowMissingColumns=True)
    groups = OrderedGroups.of(timeline, keys, ["_position", "_turn", row_id])
    matched = groups.scan(_nearest=latest(name)).result().filter("_turn != 0")

    nearest = F.col("_nearest")
    if within_seconds is not None:
        gap_seconds = F.abs(seconds_between(nearest[fact_time], row_time))
        nearest = F.when(gap_seconds <= within_seconds, nearest)
    return matched.select(*rows.columns, nearest.alias(name))
