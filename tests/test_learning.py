"""Evaluate trained models on held-out rows and verify optimization results by brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from senseweave.learning import classifiers, next_place, routines
from senseweave.operators import activities, places
from senseweave.plans.catalog import JOBS
from senseweave.primitives.ordered import SLICE_ROWS_SETTING
from senseweave.sources.tables import read_table
from tests.building import (
    timestamp_at,
    make_gps_fix,
    make_input_df,
    iso_timestamp_at,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_reference_sql


def held_out(df):
    return df.where("held_out AND label IS NOT NULL").toPandas()


def is_held_out(event_time):
    return event_time is not None and event_time.timestamp() // 300 % 5 == 0


@pytest.mark.parametrize(
    ("name", "least"), [("learn_decisions", 0.8), ("learn_safety_triage", 0.78)]
)
def test_held_out_roc_auc(spark, data_root, name, least):
    held_out_pdf = held_out(JOBS[name](spark, str(data_root / "sf0.1")))
    positive, negative = (
        held_out_pdf.probability[held_out_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive[:, None] - negative).mean() + 1) / 2 >= least


@pytest.mark.parametrize(
    ("name", "least"),
    [("learn_activity", 0.68), ("learn_zone", 0.75), ("predict_next_place", 0.55)],
)
def test_held_out_accuracy(spark, data_root, name, least):
    held_out_pdf = held_out(JOBS[name](spark, str(data_root / "sf0.1")))
    assert (held_out_pdf.label == held_out_pdf.predicted).mean() >= least


def test_every_situation_is_scored_and_split_by_time(spark, awkward_dir):
    situations = run_reference_sql("timed_situations", awkward_dir)
    end_times = {row["situation_id"]: row["ended_at"] for row in situations}
    expected = [
        (
            row["situation_id"],
            is_held_out(end_times[row["situation_id"]]),
            row["should_act"],
        )
        for row in run_reference_sql("decide_situations", awkward_dir)
    ]
    rows = JOBS["learn_decisions"](spark, awkward_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_stays_are_labelled_with_next_place_when_it_differs(spark, awkward_dir):
    visits = run_reference_sql("place_visits", awkward_dir)
    stays = [visit for visit in visits if visit["zone_type"] not in (None, "transit")]
    stays.sort(
        key=lambda stay: (stay["user_id"], stay["arrived_at"], stay["first_fix_id"])
    )
    labels = {
        stay["first_fix_id"]: next_stay["place_label"]
        for stay, next_stay in pairwise(stays)
        if next_stay["user_id"] == stay["user_id"]
        and next_stay["place_label"] != stay["place_label"]
        and (next_stay["arrived_at"] - stay["left_at"]).total_seconds() <= 7200
    }
    rows = JOBS["predict_next_place"](spark, awkward_dir).collect()
    assert sorted(
        (row.first_fix_id, row.held_out, row.label) for row in rows
    ) == sorted(
        (s["first_fix_id"], is_held_out(s["arrived_at"]), labels.get(s["first_fix_id"]))
        for s in stays
    )
    training_labels = {row.label for row in rows if not row.held_out} - {None}
    assert {row.predicted for row in rows} <= training_labels


@pytest.mark.parametrize(
    ("learn", "yes", "no"),
    [
        (classifiers.learn_probability, True, False),
        (classifiers.learn_class, "yes", "no"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, learn, yes, no):
    def fit_predict(run_name, held_out_label):
        training_rows = [(False, yes, ["fire"]), (False, no, ["tea"])] * 3
        rows = (
            training_rows
            + [(True, held_out_label, ["fire"])] * 20
            + [(False, None, []), (True, None, ["new"])]
        )
        examples_df = spark.createDataFrame(
            rows, ["held_out", "label", "tokens"]
        ).coalesce(1)
        return [
            row[-1] for row in learn(examples_df, str(tmp_path / run_name)).collect()
        ]

    baseline = fit_predict("honest", yes)
    assert fit_predict("poisoned", no) == baseline
    assert baseline[0] > baseline[1] and None not in baseline


@pytest.mark.parametrize("label", [None, True, False])
def test_training_handles_single_class_or_no_labels(spark, tmp_path, label):
    schema = "held_out BOOLEAN, label BOOLEAN, tokens ARRAY<STRING>"
    examples_df = spark.createDataFrame(
        [(False, label, []), (True, True, ["a"])], schema
    )
    predictions = classifiers.learn_probability(
        examples_df, str(tmp_path / "probability")
    ).collect()
    assert [row.probability for row in predictions] == [
        0.5 if label is None else float(label)
    ] * 2

    string_labels_df = examples_df.withColumn("label", F.col("label").cast("string"))
    predictions = classifiers.learn_class(
        string_labels_df, str(tmp_path / "class")
    ).collect()
    assert [row.predicted for row in predictions] == [predictions[0].label] * 2


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    examples_df = spark.range(300).selectExpr(
        "false AS held_out",
        "string(id) AS label",
        "array('shared', string(id)) AS tokens",
    )
    predictions_df = classifiers.learn_class(examples_df, f"{tmp_path}/model")
    assert predictions_df.where("predicted = label").count() == 300


def test_global_counts_break_ties_between_rare_destinations(spark, tmp_path):
    # The user visited "y" and "z" equally often. Among other users, "z" ranks 21st.
    transitions = [(f"user {n}", f"place {n % 20}") for n in range(100)]
    transitions += [("bob", "z"), ("ann", "y"), ("ann", "z")]
    stays_df = spark.createDataFrame(
        [
            (n, user, "home", timestamp_at(600), timestamp_at(700), place)
            for n, (user, place) in enumerate(transitions)
        ],
        [
            "first_fix_id",
            "user_id",
            "place_label",
            "arrived_at",
            "left_at",
            "next_place",
        ],
    )
    predictions_df = next_place.fit_predict_next_place(
        stays_df, f"{tmp_path}/model"
    ).where("user_id = 'ann'")
    assert [row.predicted for row in predictions_df.collect()] == ["z", "z"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_routine_clusters_are_compact_converged_and_deterministic(
    spark, data_root, scale
):
    fixes_df = read_table(spark, str(data_root / scale), "gps_fixes")
    first_pdf, second_pdf = (
        routines.cluster_days(shares_df).orderBy("user_id", "fix_date").toPandas()
        for shares_df in (
            routines.compute_zone_shares(fixes_df),
            routines.compute_zone_shares(fixes_df).repartition(5),
        )
    )
    assert first_pdf.equals(second_pdf) and set(first_pdf.routine) == {0, 1, 2, 3}

    shares = first_pdf[list(routines.SHARE_COLUMNS)].to_numpy()
    cluster_ids = first_pdf.routine.to_numpy()
    centroids = np.array([shares[cluster_ids == i].mean(axis=0) for i in range(4)])
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(shares.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert ((shares - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (
        (shares - shares.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("zones", [["work"], ["work", "private", "transit"]])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, zones):
    fixes = [
        make_gps_fix(day, day * 86_400, zone_type=zone)
        for day, zone in enumerate(zones * 2)
    ]
    rows = JOBS["cluster_routines"](
        spark, write_tables(tmp_path, gps_fixes=fixes)
    ).collect()
    assert {row.routine for row in rows} == set(range(len(zones)))
    assert len({row[2:] for row in rows}) == len(zones)


def compute_labelling_cost(chain, labels):
    mismatch_cost = sum(
        weight for (observed, weight), label in zip(chain, labels) if label != observed
    )
    return mismatch_cost + 0.4 * sum(a != b for a, b in pairwise(labels))


def compute_min_cost(chain):
    """Return the minimum labelling cost using standard Viterbi over every label at every step."""
    costs = dict.fromkeys((observed for observed, _ in chain), 0.0)
    for observed, weight in chain:
        switch_cost = min(costs.values()) + 0.4
        costs = {
            label: min(cost, switch_cost) + (label != observed) * weight
            for label, cost in costs.items()
        }
    return min(costs.values())


def test_smoothing_matches_brute_force_optimum_on_short_chains(spark):
    rng = random.Random(2)
    weights = [0.0, 0.1, 0.2, 0.4, 0.5, 0.8, 1.0]
    chains = [
        [(rng.choice("abc"), rng.choice(weights)) for _ in range(7)] for _ in range(60)
    ]
    situations = [
        {
            "situation_id": 10 * chain_index + step,
            "user_id": "ann",
            "timestamp_end": iso_timestamp_at(4201 * chain_index + 600 * step),
            "state": {"activity": {"value": observed, "confidence": weight}},
        }
        for chain_index, chain in enumerate(chains)
        for step, (observed, weight) in enumerate(chain)
    ]
    rows = sorted(
        activities.smooth(make_input_df(spark, "situations", situations)).collect()
    )
    for chain_index, chain in enumerate(chains):
        chain_rows = [row for row in rows if row.chain_id == 10 * chain_index]
        min_cost = min(
            compute_labelling_cost(chain, labels) for labels in product("abc", repeat=7)
        )
        assert [row.chain_cost for row in chain_rows] == pytest.approx([min_cost] * 7)
        assert compute_labelling_cost(
            chain, [row.smoothed for row in chain_rows]
        ) == pytest.approx(min_cost)


@pytest.mark.parametrize("slice_rows", [5, 10**9])
def test_smoothing_is_optimal_on_edge_case_chains(
    spark, configure, awkward_dir, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    smoothed_rows = JOBS["smooth_activities"](spark, awkward_dir).collect()
    rows_by_id = {row.situation_id: row for row in smoothed_rows}

    situations = [
        row
        for row in run_reference_sql("timed_situations", awkward_dir)
        if row["ended_at"]
    ]
    chains, last_by_user = defaultdict(dict), {}
    for situation in sorted(
        situations, key=lambda row: (row["ended_at"], row["situation_id"])
    ):
        activity = (situation["state"] or {}).get("activity") or {}
        if activity.get("value") is None:
            continue
        user, ended_at, situation_id = (
            situation[key] for key in ("user_id", "ended_at", "situation_id")
        )
        continues_chain = (
            user in last_by_user
            and (ended_at - last_by_user[user][0]).total_seconds() <= 600
        )
        last_by_user[user] = (
            ended_at,
            last_by_user[user][1] if continues_chain else situation_id,
        )
        weight = activity["confidence"]
        weight = weight if weight is not None and 0 <= weight <= 1 else 0.5
        chains[last_by_user[user][1]][situation_id] = (activity["value"], weight)

    assert len(smoothed_rows) == sum(map(len, chains.values()))
    for chain_id, observations in chains.items():
        chain, chain_rows = list(observations.values()), [
            rows_by_id[situation_id] for situation_id in observations
        ]
        min_cost = pytest.approx(compute_min_cost(chain))
        assert all(
            (row.chain_id, row.chain_cost) == (chain_id, min_cost) for row in chain_rows
        )
        assert {row.smoothed for row in chain_rows} <= {
            row.observed for row in chain_rows
        }
        assert (
            compute_labelling_cost(chain, [row.smoothed for row in chain_rows])
            == min_cost
        )


def test_place_discovery_is_independent_of_tile_size(spark, tmp_path):
    rng = random.Random(4)
    cells = [cell for cell in product(range(-12, 12), repeat=2) if rng.random() < 0.4]
    fixes = [
        make_gps_fix(
            fix_id,
            0,
            latitude=(lat_index + 0.5) / 5000,
            longitude=(lon_index + 0.5) / 5000,
        )
        for fix_id, (lat_index, lon_index) in zip(
            rng.sample(range(9999), 9999), cells * 3
        )
    ]
    data_dir = write_tables(tmp_path, gps_fixes=fixes)
    places_df = places.discover(read_table(spark, data_dir, "gps_fixes"), tile_cells=3)
    assert assert_matches_sql(places_df, "discover_places", data_dir) > 3
