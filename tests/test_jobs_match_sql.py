"""Every job with a reference SQL query must return exactly the same rows as that query."""

from __future__ import annotations

from functools import partial
from importlib.resources import files

import pytest
from senseweave.plans.catalog import JOBS
from senseweave.primitives.ordered import SLICE_ROWS_SETTING
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [
    name
    for name in JOBS
    if files("senseweave.plans.sql").joinpath(f"{name}.sql").is_file()
]

ORDER_DEPENDENT_JOBS = [
    "calendar_attendance",
    "contexts_to_situations",
    "daily_distance",
    "free_slots",
    "late_events",
    "late_risk_alerts",
    "locate_safety_alerts",
    "media_catalog",
    "meeting_sessions",
    "missing_item_alerts",
    "notification_cooldown",
    "place_visits",
    "stationary_spells",
    "stream_question_scenes",
    "stream_zone_changes",
    "travel_times",
]
RULE_DRIVEN_JOBS = [
    "detect_hazards",
    "primary_cue",
    "stream_cue_trends",
    "stream_hazard_alerts",
    "tag_visual_cues",
    "top_hazard_alert",
]


def check(spark, data_dir, name):
    assert assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, side_by_side, name):
    side_by_side(partial(check, spark, str(data_root / "sf0.01")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, side_by_side, name):
    side_by_side(partial(check, spark, awkward_dir))


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_matches_sql_with_small_slice_size(
    spark, awkward_dir, configure, side_by_side, name
):
    configure(SLICE_ROWS_SETTING, 12)
    side_by_side(partial(check, spark, awkward_dir))
