"""Recurrences that window functions can't express, such as "still near this stay's first GPS fix".

Rows are split into runs wherever the state is known to reset, and each run is folded with Spark's
``aggregate``. Only a run that crosses an :class:`OrderedGroups` slice boundary needs the previous
slice's final state. Those states are computed speculatively: all slices run in parallel from a
guessed initial state, and mispredicted slices are recomputed. The result always matches a
sequential fold. The number of passes doesn't grow with the number of slices, unless one run spans
many of them and its state keeps depending on the initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once, scan_array
from senseweave.primitives.ordered import SLICE, OrderedGroups
from senseweave.sources.storage import checkpoint

# The state array is copied on every append, so long runs are processed in chunks.
_CHUNK_ROWS = 512


def fold(
    groups: OrderedGroups,
    step: Callable[[Column, Column], Column],
    state_ddl: str,
    opens: str = "false",
    reverse: bool = False,
) -> OrderedGroups:
    """Fold each group in order, adding the state column given by ``state_ddl`` (``"name TYPE"``).

    ``step(state, row)`` returns the state after a row. The input state is null for a group's first
    row (its last with ``reverse``), and for every row that matches the SQL predicate ``opens``.
    """
    recurrence = _Recurrence(groups, step, *state_ddl.split(maxsplit=1), reverse)
    runs, initial_states = recurrence.runs(opens), {}
    if groups.cut_groups:
        runs = checkpoint(runs)
        slice_ranges = [
            slices[::-1] if reverse else slices for slices in groups.cut_groups
        ]
        initial_states = _settle(
            recurrence,
            checkpoint(runs.filter(f"{SLICE} > 0 AND _is_last")),
            slice_ranges,
        )
    return replace(groups, rows=recurrence.rows_with_states(runs, initial_states))


@dataclass(frozen=True)
class _Recurrence:
    """A fold over sliced groups. Initial and final states are passed as JSON, keyed by slice ID."""

    groups: OrderedGroups
    step: Callable[[Column, Column], Column]
    name: str
    kind: str
    reverse: bool

    def runs(self, opens: str) -> DataFrame:
        """Collect the ``_rows`` of each run within a slice. Run 0 continues the previous slice."""
        rows = self.groups.rows
        keys = [*self.groups.keys, SLICE]
        order = [
            F.desc(name) if self.reverse else F.asc(name) for name in self.groups.order
        ]
        window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        reset_count = F.count_if(F.expr(opens))
        numbered = rows.select(
            *keys,
            reset_count.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
                "_run"
            ),
            reset_count.over(unbounded_window).alias("_runs"),
            F.row_number().over(window).alias("_place"),
            F.struct("*").alias("_row"),
        )
        return numbered.groupBy(*keys, "_run").agg(
            F.expr("max(_runs) = _run AS _is_last"),
            F.expr("sort_array(collect_list((_place, _row)))._row AS _rows"),
        )

    def exits(
        self, last_runs: DataFrame, initial_states: Mapping[int, str | None]
    ) -> dict[int, str]:
        state = F.aggregate("_rows", "_entry", self._step)
        state_json = F.nullif(F.to_json(F.struct(state.alias("state"))), F.lit("{}"))
        return dict(
            self._entered(last_runs, initial_states).select(SLICE, state_json).collect()
        )

    def rows_with_states(
        self, runs: DataFrame, initial_states: Mapping[int, str | None]
    ) -> DataFrame:
        chunk_starts = f"sequence(1, size(_rows), {_CHUNK_ROWS})"
        chunked_runs = with_columns_evaluated_once(
            self._entered(runs, initial_states),
            _parts=F.expr(
                f"transform({chunk_starts}, start -> slice(_rows, start, {_CHUNK_ROWS}))"
            ),
        )
        chunk_initial_states = scan_array(
            F.expr("slice(_parts, 1, size(_parts) - 1)"),
            F.col("_entry"),
            lambda state, rows: F.aggregate(rows, state, self._step),
        )
        chunks = chunked_runs.select(
            F.inline(F.arrays_zip("_parts", chunk_initial_states)).alias(
                "rows", "entry"
            )
        )
        states = scan_array(F.col("rows"), F.col("entry"), self._step)
        row_state_pairs = F.arrays_zip("rows", F.slice(states, 2, _CHUNK_ROWS))
        exploded = chunks.select(F.inline(row_state_pairs).alias("_row", self.name))
        return exploded.select("_row.*", self.name)

    def _step(self, state: Column, row: Column) -> Column:
        return self.step(state, row).cast(self.kind)

    def _entered(
        self, runs: DataFrame, initial_states: Mapping[int, str | None]
    ) -> DataFrame:
        """Add each run's initial state as the ``_entry`` column."""
        if not any(initial_states.values()):
            return runs.withColumn("_entry", F.lit(None).cast(self.kind))
        # Safe to broadcast: the number of split points is bounded, with at most two slices each.
        states_df = runs.sparkSession.createDataFrame(
            [*initial_states.items()], f"{SLICE} INT, _entry STRING"
        )
        initial_state = F.when(
            F.col("_run") == 0, F.from_json("_entry", f"state {self.kind}")["state"]
        )
        return runs.join(F.broadcast(states_df), SLICE, "left").withColumn(
            "_entry", initial_state
        )


def _settle(
    recurrence: _Recurrence, last_runs: DataFrame, slice_ranges: Sequence[range]
) -> dict[int, str | None]:
    """Compute the initial state of every slice by iterating to a fixed point.

    Each pass resolves at least one more slice per group, and collects one state per slice.
    """
    initial_states: dict[int, str | None] = {
        slice_id: None for slices in slice_ranges for slice_id in slices
    }
    final_states: dict[int, str | None] = {}
    stale_slices = list(initial_states)
    while stale_slices:
        runs = last_runs.filter(f"{SLICE} IN ({','.join(map(str, stale_slices))})")
        final_states.update(
            {slice_id: initial_states[slice_id] for slice_id in stale_slices}
        )
        final_states.update(recurrence.exits(runs, initial_states))

        stale_slices = []
        for slices in slice_ranges:
            state = None
            for slice_id in slices:
                assumed_state, initial_states[slice_id] = (
                    initial_states[slice_id],
                    state,
                )
                if assumed_state != state:
                    stale_slices.append(slice_id)
                # A slice that left one input state unchanged will probably do the same for another.
                if final_states[slice_id] != assumed_state:
                    state = final_states[slice_id]
    return initial_states
