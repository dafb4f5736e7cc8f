"""A resettable cooldown timer, evaluated in a fixed number of parallel steps.

The timeline is split into slices. A slice's exit state depends only on its entry state, the time
of the last reset before it, and only resets shortly before the slice matter. Each slice is
therefore evaluated in parallel for every possible entry state, and the resulting state transitions
are composed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import scan_array
from senseweave.functions.time import DAY
from senseweave.sources.storage import checkpoint


def find_timer_expirations(
    ticks_df: DataFrame, keys: Sequence[str], wait_seconds: int
) -> DataFrame:
    """Return the ``keys`` and ``second`` of the ticks at which the timer has expired.

    ``ticks_df`` has one row per key and epoch ``second``. A tick resets the timer if the timer has
    expired or the tick is ``forced``. The timer counts as expired at a key's first tick.
    """
    cooldown = max(wait_seconds, 1)
    slice_seconds = max(wait_seconds, DAY)
    null_state = F.lit(None).cast("bigint")

    def is_expired(last_reset: Column, tick: Column) -> Column:
        return F.isnull(last_reset) | (tick["second"] - last_reset >= cooldown)

    def update_last_reset(last_reset: Column, tick: Column) -> Column:
        return F.when(
            is_expired(last_reset, tick) | tick["forced"], tick["second"]
        ).otherwise(last_reset)

    def compute_exit_state(entry_state: Column) -> Column:
        return F.aggregate("ticks", entry_state, update_last_reset)

    def apply_transition(last_reset: Column, transition: Column) -> Column:
        return F.get(
            transition["exits"],
            F.zeroifnull(F.array_position(transition["entries"], last_reset)).cast(
                "int"
            ),
        )

    def accumulate_expirations(acc: Column, tick: Column) -> Column:
        last_reset, expirations = acc["last"], acc["due"]
        updated = F.when(
            is_expired(last_reset, tick), F.concat(expirations, F.array(tick["second"]))
        ).otherwise(expirations)
        return F.struct(
            update_last_reset(last_reset, tick).alias("last"), updated.alias("due")
        )

    tick_slice = f"second div {slice_seconds}"
    last_slice = f"(second + {cooldown - 1}) div {slice_seconds}"
    slices_df = checkpoint(
        ticks_df.selectExpr(
            "*", f"explode(sequence({tick_slice}, {last_slice})) AS slice"
        )
        .groupBy(*keys, "slice")
        .agg(
            F.expr(
                f"sort_array(collect_list(if(slice = {tick_slice}, (second, forced), NULL))) AS ticks"
            ),
            F.expr(f"collect_list(if(slice = {tick_slice}, NULL, second)) AS entries"),
        )
    )
    # The first exit state is for a timer that had already expired before the slice.
    exit_states = F.transform(
        F.concat(F.array(null_state), "entries"), compute_exit_state
    ).alias("exits")
    transitions_df = slices_df.select(
        *keys, F.inline(F.array(F.struct("slice", "entries", exit_states)))
    )
    sorted_transitions = F.expr(
        "sort_array(collect_list((slice, entries, exits))) AS ways"
    )
    entry_states = F.arrays_zip(
        "ways.slice", scan_array(F.col("ways"), null_state, apply_transition)
    )
    entry_states_df = transitions_df.groupBy(*keys).agg(sorted_transitions)
    entry_states_df = entry_states_df.select(
        *keys, F.inline(entry_states).alias("slice", "entry")
    )

    initial_acc = F.expr("struct(entry AS last, cast(array() AS ARRAY<BIGINT>) AS due)")
    expiration_second = F.explode(
        F.aggregate("ticks", initial_acc, accumulate_expirations)["due"]
    ).alias("second")
    return slices_df.join(entry_states_df, [*keys, "slice"]).select(
        *keys, expiration_second
    )
