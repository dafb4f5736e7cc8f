"""Sketch estimates must stay within their stated error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from senseweave.plans.catalog import JOBS
from tests.building import message, update, write_tables
from tests.comparing import run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags = defaultdict(list)
    for event in run_reference_sql("sensor_events", data_dir):
        hour = event["arrived_at"].replace(minute=0, second=0, microsecond=0)
        lag = event["arrived_at"] - event["event_time"]
        lags[event["topic"], hour].append(lag.total_seconds())

    rows = JOBS["approx_arrival_lag"](spark, data_dir).collect()
    assert {row[:2]: row.events for row in rows} == {
        key: len(lags[key]) for key in lags
    }
    for row in rows:
        sorted_lags = sorted(lags[row[:2]])
        tolerance = 0.005 * row.events + 1
        assert row.p50 <= row.p95 <= row.p99
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(sorted_lags, value) + 1
            max_rank = bisect_right(sorted_lags, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.events
                <= max_rank + tolerance
            )


def test_active_users_and_contexts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for event in run_reference_sql("sensor_events", data_dir):
        for key in product(
            (event["topic"], "ALL"), (str(event["event_time"].date()), "ALL")
        ):
            groups[key].append((event["user_id"], event["bucket"]))

    rows = JOBS["approx_active_users"](spark, data_dir).collect()
    assert {row[:2]: row.events for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        contexts = set(groups[row[:2]])
        assert row.contexts == pytest.approx(len(contexts), rel=0.05, abs=2)
        assert row.users == pytest.approx(
            len({user for user, _ in contexts}), rel=0.05, abs=2
        )


def test_stored_sketches_merge_across_runs(spark, tmp_path):
    for day, users in enumerate([["ann", "bob"], ["bob", "eve"]]):
        messages = [
            message(i, "video", day * 86_400, user) for i, user in enumerate(users)
        ]
        data_dir = write_tables(tmp_path / str(day), topic_messages=messages)
        totals_df = JOBS["approx_active_users"](spark, data_dir, str(tmp_path))
    assert totals_df.filter("topic = 'ALL' AND event_day = 'ALL'").first()[2:] == (
        4,
        3,
        4,
    )


def check_frequent_items(spark, data_dir):
    counts = {"vision": Counter(), "audio": Counter()}
    for context in run_reference_sql("current_contexts", data_dir):
        for modality, field in (("vision", "objects"), ("audio", "keywords")):
            items = context[modality][field] or []
            counts[modality].update({item.lower() for item in items if item})

    rows = JOBS["approx_frequent_items"](spark, data_dir).collect()
    for row in rows:
        exact_counts = counts[row.modality]
        assert (
            row.total == exact_counts.total()
            and exact_counts[row.item] >= 0.004 * row.total
        )
        assert abs(row.estimate - exact_counts[row.item]) <= 0.001 * row.total
    for modality, exact_counts in counts.items():
        total = exact_counts.total()
        frequent_items = {
            item for item, count in exact_counts.items() if count >= 0.005 * total
        }
        assert frequent_items <= {row.item for row in rows if row.modality == modality}
    return rows


def test_frequent_items(spark, data_dir):
    assert check_frequent_items(spark, data_dir)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_objects(index):
        repeated_items = ["cup"] * (index < 520) + ["pen"] * (index >= 1620)
        return repeated_items + [f"thing {index} {n}" for n in range(50)]

    updates = [update(15 * i, vision={"objects": make_objects(i)}) for i in range(2000)]
    random.Random(0).shuffle(updates)
    rows = check_frequent_items(spark, write_tables(tmp_path, context_updates=updates))
    assert [row.item for row in rows] == ["cup"]
