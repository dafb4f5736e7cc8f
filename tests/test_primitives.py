"""Tests for the skew-handling primitives, checked against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from senseweave.primitives import ordered, similarity
from senseweave.primitives.asof import as_of_join
from senseweave.primitives.components import connected_components
from senseweave.primitives.fold import fold
from senseweave.primitives.joins import (
    checkpoint_for_lookup,
    split_skewed_groups,
    with_group_totals,
)
from senseweave.primitives.ordered import SLICE, SLICE_ROWS_SETTING, OrderedGroups
from senseweave.primitives.similarity import find_similar_sets
from senseweave.primitives.timeline import merge_spans, with_range_aggregates
from senseweave.primitives.timer import find_timer_expirations


@pytest.fixture
def skewed():
    """Return (key, time, id, value) rows skewed towards one hot key and one timestamp within it."""
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot"] * 6 + ["a", "z", str(row_id % 40)]),
            rng.choice([50, rng.randrange(100)]),
            row_id,
            rng.choice([None, rng.randrange(1000)]),
        )
        for row_id in range(1500)
    ]


def make_ordered_groups(spark, rows):
    df = spark.createDataFrame(rows, "key STRING, time INT, id INT, value INT")
    return OrderedGroups.of(df, ["key"], ["time", "id"])


def sort_and_group_rows(rows, reverse=False):
    ordered_rows = sorted(rows, key=lambda row: row[:3], reverse=reverse)
    return [list(group) for _, group in groupby(ordered_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
def test_running_aggregates_are_independent_of_slice_size(
    spark, configure, skewed, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    scanned = make_ordered_groups(spark, skewed).scan(
        number=ordered.running_count(),
        peak=ordered.max_before("value"),
        last=ordered.latest("value"),
        before=ordered.previous_row("id"),
    )
    expected = {}
    for group in sort_and_group_rows(skewed):
        values, previous_row = [], None
        for row_number, (_, _, row_id, value) in enumerate(group, start=1):
            previous_max = max(values, default=None)
            values += [] if value is None else [value]
            expected[row_id] = (
                row_number,
                previous_max,
                values[-1] if values else None,
                previous_row,
            )
            previous_row = (row_id,)
    assert {row.id: row[-4:] for row in scanned.result().collect()} == expected


def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark, configure, skewed):
    configure(SLICE_ROWS_SETTING, 100)
    slice_sizes = Counter(
        make_ordered_groups(spark, skewed).rows.select("key", SLICE).collect()
    )
    assert max(slice_sizes.values()) < 250
    assert all(slice_id == 0 for key, slice_id in slice_sizes if key.isdigit())


def test_number_of_slice_boundaries_is_capped(spark, configure, skewed, monkeypatch):
    configure(SLICE_ROWS_SETTING, 1)
    monkeypatch.setattr(ordered, "MAX_CUTS", 5)
    groups = make_ordered_groups(spark, skewed)
    assert 0 < sum(len(slices) - 1 for slices in groups.cut_groups) <= 5
    assert groups.rows.count() == len(skewed)


@pytest.mark.parametrize(
    ("reverse", "slice_rows"), [(False, 200), (True, 200), (False, 10**9)]
)
def test_fold_is_exact_when_state_depends_on_all_prior_rows(
    spark, configure, skewed, reverse, slice_rows
):
    def update_checksum(state, row):
        return (F.zeroifnull(state) * 31 + F.zeroifnull(row["value"])) % 1_000_003

    configure(SLICE_ROWS_SETTING, slice_rows)
    folded = fold(
        make_ordered_groups(spark, skewed),
        update_checksum,
        "sum BIGINT",
        reverse=reverse,
    )
    expected = {}
    for group in sort_and_group_rows(skewed, reverse):
        state = 0
        for _, _, row_id, value in group:
            state = expected[row_id] = (state * 31 + (value or 0)) % 1_000_003
    assert bool(folded.cut_groups) == (slice_rows == 200)
    assert dict(folded.result().select("id", "sum").collect()) == expected


def test_fold_with_constant_state_converges_in_few_passes(spark, configure, skewed):
    def keep_first_id(state, row):
        return F.coalesce(state, row["id"])

    configure(SLICE_ROWS_SETTING, 10)
    groups = make_ordered_groups(spark, skewed)
    spark.sparkContext.setJobGroup("settling", "count the passes")
    folded = fold(groups, keep_first_id, "first INT")
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup("settling")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert len(job_ids) < 15 < max(map(len, groups.cut_groups))
    expected = {(group[0][0], group[0][2]) for group in sort_and_group_rows(skewed)}
    assert set(folded.result().select("key", "first").collect()) == expected


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, configure, skewed, forward, strict):
    def make_timestamped_df(rows):
        df = spark.createDataFrame(
            [row[:3] for row in rows], "key STRING, time INT, id INT"
        )
        return df.withColumn("time", F.timestamp_seconds("time"))

    configure(SLICE_ROWS_SETTING, 30)
    probes, facts = skewed[:1000], skewed[1000:]
    columns = {"row_time": "time", "row_id": "id", "fact_time": "time", "fact_id": "id"}
    options = {"within_seconds": 3, "forward": forward, "strict": strict}
    joined_df = as_of_join(
        make_timestamped_df(probes),
        make_timestamped_df(facts * 2),
        ["key"],
        name="fact",
        **columns,
        **options,
    )

    def find_nearest_fact_id(key, time):
        sign = 1 if forward else -1
        candidates = [
            (t, i)
            for k, t, i, _ in facts
            if k == key and strict <= sign * (t - time) <= 3
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    expected = [
        (row_id, find_nearest_fact_id(key, time)) for key, time, row_id, _ in probes
    ]
    assert sorted(joined_df.select("id", "fact.id").collect()) == expected


def test_group_totals_are_added_to_all_rows_including_null_keys(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, NULL, id div 500) AS key")
    totals_df = with_group_totals(df, ["key"], ["id"], size=F.count("*"))
    expected = {(None, 2000): 2000, (4, 500): 500, (5, 500): 500}
    assert Counter(totals_df.select("key", "size").collect()) == expected


@pytest.mark.parametrize(
    ("most", "wanted"), [(9, {None: 40_000, 1: 10_000}), (1, {None: 40_000})]
)
def test_split_skewed_groups_isolates_all_rows_of_largest_groups(
    spark, monkeypatch, most, wanted
):
    monkeypatch.setattr("senseweave.primitives.joins.MAX_CROWDED_GROUPS", most)
    key_expr = "CASE WHEN id < 40000 THEN NULL WHEN id < 50000 THEN 1 ELSE id DIV 10 END AS key"
    unskewed_df, skewed_df = split_skewed_groups(
        spark.range(60_000).selectExpr("id", key_expr), ["key"], ["id"]
    )
    assert dict(skewed_df.groupBy("key").count().collect()) == wanted
    assert unskewed_df.count() == 60_000 - sum(wanted.values())


@pytest.mark.parametrize(("limit", "hinted"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, limit, hinted):
    checkpoint_for_lookup(spark.range(1000), limit).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_spans_merge_when_nested_or_exactly_max_gap_apart(spark):
    spans = [(0, 0), (10, 100), (20, 25), (60, 60), (110, 110), (121, 121), (121, 121)]
    df = spark.createDataFrame(spans, "first_second LONG, last_second LONG")
    merged_df = merge_spans(
        df.selectExpr("'k' AS key", "*", "1 AS n"), ["key"], 10, n=F.sum
    )
    assert sorted(merged_df.collect()) == [("k", 0, 110, 5), ("k", 121, 121, 2)]


@pytest.mark.parametrize(("start", "end"), [(-30, 0), (1, 30), (-30, 30)])
def test_range_aggregates_include_rows_across_midnight(spark, start, end):
    seconds = [86_400 + offset for offset in (-61, -31, -30, -1, 0, 29, 30, 60)]
    df = spark.createDataFrame(
        [("k", second) for second in seconds], "key STRING, second LONG"
    )
    counts_df = with_range_aggregates(df, ["key"], start, end, near=F.count("*"))
    expected = [
        ("k", s, sum(start <= other - s <= end for other in seconds)) for s in seconds
    ]
    assert sorted(counts_df.collect()) == expected


def test_connected_components_handles_long_chains(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    edges = [*pairwise(range(200)), *pairwise(shuffled_nodes), (5000, 5000), (7, 3)]
    roots_df = connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    expected = [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 1200)]
    assert sorted(roots_df.collect()) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(2, 5), Fraction(1)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    weights = range(14, 0, -1)
    sets = [
        set(rng.choices(range(14), weights, k=rng.randint(1, 12))) for _ in range(150)
    ]
    members = [
        ("k", set_id, member) for set_id, items in enumerate(sets) for member in items
    ]
    df = spark.createDataFrame(members * 2, "key STRING, set_id INT, member INT")
    pairs_df = find_similar_sets(
        df, ["key"], threshold, 2, lambda low, high: high - low > 1, 20
    )
    expected = [
        ("k", low, high, len(a & b) / len(a | b))
        for (low, a), (high, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 2
        and high - low > 1
        and len(a & b) >= threshold * len(a | b)
    ]
    assert expected and sorted(pairs_df.collect()) == expected


def test_candidate_pairs_for_frequent_member_are_spread_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    distinct_sets_df = spark.range(200).selectExpr(
        "'k' key", "id set_id", "id digest", "array(-1, id) `all`"
    )
    ordered_sets_df = similarity._order_members_by_frequency(
        distinct_sets_df, ["key"], block_sets=20
    ).checkpoint()
    pairs_df = similarity._generate_candidate_pairs(
        ordered_sets_df, ["key"], Fraction(1, 3)
    ).filter("small_id < large_id")
    partition_sizes = Counter(pairs_df.select(F.spark_partition_id()).collect())
    assert (
        partition_sizes.total() == 200 * 199 / 2
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


@pytest.mark.parametrize("wait", [0, 600, 200_000])
def test_timer_state_carries_across_day_boundaries(spark, wait):
    rng = random.Random(1)
    ticks = [("busy", second, False) for second in range(0, 20 * 86_400, 277)]
    ticks += [
        ("some", s, rng.random() < 0.1) for s in sorted(rng.sample(range(10**6), 2500))
    ]
    ticks += [
        ("edge", second, False) for second in (85_801, 86_400, 86_401, 172_799, 400_000)
    ]
    last_reset, expected = {}, []
    for key, second, forced in ticks:
        if expired := key not in last_reset or second - last_reset[key] >= wait:
            expected.append((key, second))
        if expired or forced:
            last_reset[key] = second
    df = spark.createDataFrame(ticks, "key STRING, second LONG, forced BOOLEAN")
    assert sorted(find_timer_expirations(df, ["key"], wait).collect()) == sorted(
        expected
    )
