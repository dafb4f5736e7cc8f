"""Removing flicker from each user's sequence of detected activities.

The cheapest labelling of a chain is found exactly by the Viterbi algorithm: a forward pass keeps
the cost of ending on each label, and a backward pass reads off the best path. As every switch
costs the same, a label that falls a whole switch behind the leader need not be remembered, which
keeps the state tiny and lets even one endless chain be worked on in parallel slices.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import bind, with_columns_evaluated_once
from senseweave.functions.numbers import valid_confidence
from senseweave.functions.time import MINUTE, parse_event_time
from senseweave.primitives.fold import fold
from senseweave.primitives.ordered import OrderedGroups, latest

SWITCH_COST = 0.4
DEFAULT_CONFIDENCE = 0.5
CHAIN_GAP_SECONDS = 10 * MINUTE

# The leading label, how far each close label is behind it, and how far all others are. Then the
# label that the best path to the observed one comes from, and the rise in the leader's cost.
_VITERBI_STATE_SCHEMA = """STRUCT<
    leader STRING, behind ARRAY<STRUCT<label STRING, gap DOUBLE>>, others DOUBLE,
    came_from STRING, cost DOUBLE>"""


def smooth(
    situations: DataFrame,
    switch_cost: float = SWITCH_COST,
    gap_seconds: int = CHAIN_GAP_SECONDS,
) -> DataFrame:
    """Relabel each chain of situations at the least cost.

    Overruling a detection costs its confidence, and each change of label costs ``switch_cost``.
    """
    weight = F.coalesce(
        valid_confidence("state.activity.confidence"), F.lit(DEFAULT_CONFIDENCE)
    )
    detections = situations.select(
        "situation_id",
        "user_id",
        "timestamp_end",
        F.col("state.activity.value").alias("observed"),
        weight.alias("weight"),
    )
    timed = (
        with_columns_evaluated_once(
            detections, second=F.unix_seconds(parse_event_time("timestamp_end"))
        )
        .filter("observed IS NOT NULL AND second IS NOT NULL")
        .drop("timestamp_end")
        .distinct()
    )
    opens = F.expr(f"coalesce(second - before > {gap_seconds}, true)")
    chains = (
        OrderedGroups.of(timed, ["user_id"], ["second", "situation_id"])
        .scan(before=latest("second", inclusive=False))
        .transform(lambda rows: rows.withColumn("opens", opens).drop("before"))
        .scan(chain_id=latest(F.expr("if(opens, situation_id, NULL)")))
    )
    raced = fold(
        chains,
        partial(_viterbi_forward_step, switch_cost),
        f"race {_VITERBI_STATE_SCHEMA}",
        opens="opens",
    )
    steps = raced.transform(
        lambda rows: rows.select("*", "race.*").drop("race", "behind")
    )
    traced = fold(
        steps,
        _viterbi_backtrack_step,
        "path STRUCT<label STRING, earlier STRING>",
        reverse=True,
    )
    totalled = traced.with_totals(["chain_id"], chain_cost=F.sum("cost")).result()
    return totalled.selectExpr(
        "situation_id", "chain_id", "observed", "path.label AS smoothed", "chain_cost"
    )


def _viterbi_forward_step(switch_cost: float, race: Column, row: Column) -> Column:
    """Charge every label but the observed one."""
    observed, weight = row["observed"], row["weight"]
    leader = F.coalesce(race["leader"], observed)
    others = F.zeroifnull(race["others"])
    behind = F.coalesce(race["behind"], F.array())
    own = F.get(F.filter(behind, lambda entry: entry["label"] == observed), 0)

    def advance(handicap: Column) -> Column:
        cost = F.least(handicap, weight)
        field = F.least(others + (weight - cost), F.lit(switch_cost))
        rivals = F.filter(behind, lambda entry: entry["label"] != observed)
        charged = F.transform(
            rivals, lambda e: e.withField("gap", e["gap"] + (weight - cost))
        )
        renewed = F.struct(observed.alias("label"), (handicap - cost).alias("gap"))
        close = F.filter(
            F.concat(charged, F.array(renewed)), lambda entry: entry["gap"] < field
        )
        return F.struct(
            F.when(handicap < weight, observed).otherwise(leader).alias("leader"),
            F.sort_array(close).alias("behind"),
            field.alias("others"),
            F.when(handicap < switch_cost, observed)
            .otherwise(leader)
            .alias("came_from"),
            cost.alias("cost"),
        )

    return bind(F.coalesce(own["gap"], others), advance)


def _viterbi_backtrack_step(path: Column, row: Column) -> Column:
    """Follow the best path backwards, starting from the leader at a chain's last situation."""
    label = F.coalesce(path["earlier"], row["leader"])
    earlier = F.when(label == row["observed"], row["came_from"]).otherwise(label)
    return F.struct(
        label.alias("label"), F.when(~row["opens"], earlier).alias("earlier")
    )
