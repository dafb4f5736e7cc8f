"""Physical plan tests covering scans, shuffles and Python execution."""

from __future__ import annotations

import re

import pytest

from senseweave.operators import decisions
from senseweave.plans.catalog import JOBS


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    """Return a function that gets a job's physical plan as an operator tree and operator details."""

    def explain(name):
        JOBS[name](spark, awkward_dir).explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree, details

    return explain


def test_fusion_uses_one_scan_one_shuffle_and_one_parse_per_topic(plan):
    tree, details = plan("fuse_contexts")
    assert (tree.count("Scan parquet"), tree.count("Exchange")) == (1, 1)
    assert details.count("from_json(") == 3 and "partial_min" in details
    assert re.search(r"PushedFilters: .*In\(topic", details)


def test_fusion_conflicts_use_one_shuffle_and_one_sort_for_unskewed_buckets(plan):
    above_scan, scan, _ = plan("fusion_conflicts")[0].partition("Scan parquet")
    assert scan and "Join" not in above_scan
    assert (above_scan.count("Exchange"), above_scan.count("Sort")) == (1, 1)


@pytest.mark.parametrize("name", ["tag_audio_cues", "primary_cue", "top_hazard_alert"])
def test_rules_add_no_shuffle_or_join_to_compaction(plan, name):
    tree, _ = plan(name)
    assert tree.count("Exchange") == 1 and "Join" not in tree


def test_decision_consistency_filters_group_totals_before_join(plan):
    tree, details = plan("decision_consistency")
    assert re.search(r"^Condition : .*\(outcomes#\w+ > 1\)", details, re.MULTILINE)
    assert (
        tree.index("SortMergeJoin") < tree.index("Filter") and "Broadcast" not in tree
    )


def test_decision_consistency_shuffles_features_only_to_deduplicate_situations(
    plan, monkeypatch
):
    monkeypatch.setattr(decisions, "checkpoint", lambda df: df)
    details = plan("decision_consistency")[1]
    shuffles = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", details)
    feature_shuffle_keys = [
        keys
        for columns, keys in shuffles
        if re.search(r"_summary#|\bfeatures#", columns)
    ]
    assert shuffles and all(
        re.search(r"situation_id#\w+, user_id#", keys) for keys in feature_shuffle_keys
    )


@pytest.mark.parametrize("name", ["decide_with_model", "decision_report"])
def test_jobs_without_feature_comparison_skip_hashing(plan, name):
    assert "sha2(" not in plan(name)[1]


def test_scan_prunes_unused_nested_fields(plan):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan("tag_audio_cues")[1])
    assert (
        schema.endswith("audio:struct<transcript:string>>") and "vision" not in schema
    )


@pytest.mark.parametrize(
    "name", ["describe_images", "judge_safety_with_model", "media_catalog"]
)
def test_media_bytes_are_never_shuffled(plan, name):
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan(name)[1])
    assert shuffle_inputs and not any(
        re.search(r"\bcontent#", columns) for columns in shuffle_inputs
    )


def test_filtering_replies_does_not_reparse_json(plan):
    assert plan("enforce_summary_contract")[1].count("parseJson(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "calendar_attendance",
        "corroborated_hazards",
        "decide_with_model",
        "hydration_reminders",
        "late_risk_alerts",
        "missing_item_alerts",
        "notification_cooldown",
        "pending_inference",
        "question_context",
        "similar_moments",
        "smooth_activities",
        "stationary_spells",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition_stages(plan, name):
    forbidden = "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(forbidden, "".join(plan(name)))
