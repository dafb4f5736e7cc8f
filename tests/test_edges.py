"""Boundary tests with hand-calculated expected rows. Transcripts and scenes are synthetic."""

from __future__ import annotations

import json

import pytest

from senseweave.operators import decisions, patterns
from senseweave.operators.situations import FEATURES
from senseweave.plans.catalog import JOBS
from senseweave.schemas import NO_AUDIO_CONTEXT
from tests.building import (
    timestamp_at,
    context_id,
    make_gps_fix,
    message,
    iso_timestamp_at,
    update,
    write_tables,
)

MIDNIGHT = 86_400
# Length of one degree of latitude on a sphere with a radius of 6,371 km.
METRES_PER_DEGREE = 111_194.9266
HAZARD_RULES = [
    dict(zip(("rule_id", "modality", "hazard", "terms", "urgency", "escalate"), rule))
    | {"recommended_action": "Go and look."}
    for rule in [
        (1, "audio", "fire", ["fire"], "HIGH", False),
        (2, "vision", "fire", ["smoke", "open flame"], "CRITICAL", True),
        (3, "audio", "impact", ["crash"], "MEDIUM", False),
        (4, "audio", "distress", ["crying"], "LOW", False),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, selects columns and sorts the rows."""

    def run_job(name, columns, **tables):
        data_dir = write_tables(tmp_path / name, hazard_rules=HAZARD_RULES, **tables)
        return sorted(JOBS[name](spark, data_dir).select(*columns.split()).collect())

    return run_job


def make_speech_update(second, transcript):
    return update(second, audio={"transcript": transcript})


def make_fire_update(second):
    return update(
        second, vision={"scene_description": "An OPEN-flame.", "objects": ["smoke"]}
    )


def make_fix_north(fix_id, second, metres):
    return make_gps_fix(fix_id, second, latitude=48 + metres / METRES_PER_DEGREE)


def make_calendar_entry(entry_id, start, end, place="Office"):
    times = {"starts_at": timestamp_at(start), "ends_at": timestamp_at(end)}
    return {"entry_id": entry_id, "user_id": "ann", "place_label": place, **times}


def test_hazard_rules_require_whole_word_matches_for_all_terms(run):
    split_phrase_update = update(45, vision={"objects": ["smoke", "open", "flame"]})
    updates = [
        make_speech_update(0, "The firewall is up."),
        make_speech_update(15, "Crying, FIRE!"),
        make_fire_update(30),
        split_phrase_update,
    ]
    assert run("detect_hazards", "context_id rule_id", context_updates=updates) == [
        (context_id(15), 1),
        (context_id(15), 4),
        (context_id(30), 2),
    ]
    top_alerts = run("top_hazard_alert", "context_id urgency", context_updates=updates)
    assert [urgency for _, urgency in top_alerts] == [None, "HIGH", "CRITICAL", None]


def test_cues_match_whole_phrases_within_same_modality(run):
    terms = [
        {
            "term_id": 1,
            "modality": "audio",
            "cue": "time",
            "cue_rank": 1,
            "term": "What time",
        },
        {
            "term_id": 2,
            "modality": "vision",
            "cue": "time",
            "cue_rank": 1,
            "term": "clock",
        },
    ]
    updates = [
        make_speech_update(0, "what... TIME?"),
        make_speech_update(15, "somewhat timely clock"),
    ]
    updates += [
        update(s, vision={"objects": [name]})
        for s, name in ((30, "a Clock"), (45, "clocks"))
    ]
    for name, second in (("tag_audio_cues", 0), ("tag_visual_cues", 30)):
        actual = run(name, "context_id cue", context_updates=updates, cue_terms=terms)
        assert actual == [(context_id(second), "time")]


def test_episode_spans_midnight_and_splits_on_gap_over_60_seconds(run):
    updates = [
        make_speech_update(MIDNIGHT + offset, "crying") for offset in (-30, 30, 91)
    ]
    assert run(
        "hazard_episodes", "started_at ended_at escalate", context_updates=updates
    ) == [
        (timestamp_at(MIDNIGHT - 30), timestamp_at(MIDNIGHT + 45), True),
        (timestamp_at(MIDNIGHT + 91), timestamp_at(MIDNIGHT + 106), False),
    ]


def test_impact_escalates_on_distress_or_silence_within_30_seconds(run):
    updates = [
        make_speech_update(0, "crash, crying"),
        update(15),
        make_speech_update(31, "crying"),
    ]
    updates += [
        make_speech_update(MIDNIGHT - 15, "crash"),
        make_speech_update(MIDNIGHT + 15, NO_AUDIO_CONTEXT),
    ]
    actual = run(
        "impact_escalations",
        "context_id followed_by delay_seconds",
        context_updates=updates,
    )
    assert actual == [(context_id(MIDNIGHT - 15), "silence", 30)]


def test_corroboration_requires_sighting_within_30_seconds_and_prefers_earlier_on_tie(
    run,
):
    updates = [
        make_fire_update(0),
        make_speech_update(30, "fire"),
        make_fire_update(60),
        make_speech_update(91, "fire"),
    ]
    actual = run(
        "corroborated_hazards",
        "context_id offset_seconds urgency",
        context_updates=updates,
    )
    assert actual == [(context_id(30), -30, "CRITICAL")]


def test_hydration_reminder_triggers_after_exactly_one_hour_and_resets_at_midnight(run):
    updates = [update(second) for second in (0, 3599, 3600, 7200, 7600, MIDNIGHT)]
    updates += [
        update(4000, vision={"objects": ["CUP"]}),
        update(5000, vision={"objects": [" cup"]}),
    ]
    actual = run(
        "hydration_reminders", "reminded_at last_drink_at", context_updates=updates
    )
    assert actual == [
        (timestamp_at(3600), None),
        (timestamp_at(7600), timestamp_at(4000)),
    ]


def test_late_risk_uses_latest_fix_in_30_minute_lookback(run):
    calendar = [
        make_calendar_entry(1, 2400, 2500),
        make_calendar_entry(2, 2401, 2500),
        make_calendar_entry(3, 9600, 9700),
    ]
    places = [(0, "office"), (0, "home"), (9000, "OFFICE"), (9001, "gym")]
    fixes = [
        make_gps_fix(fix_id, second, place_label=p)
        for fix_id, (second, p) in enumerate(places)
    ]
    tables = {"calendar_entries": calendar, "gps_fixes": fixes}
    assert run("late_risk_alerts", "entry_id current_place", **tables) == [(1, "home")]


def test_attendance_requires_half_of_fixes_and_excludes_end_time(run):
    calendar = [
        make_calendar_entry(1, 0, 100),
        make_calendar_entry(2, 50, 200),
        make_calendar_entry(3, 200, 300),
        make_calendar_entry(4, 9, 9),
    ]
    fixes = [
        make_gps_fix(n, 50 * n, place_label=place)
        for n, place in enumerate(["office", "gym", "gym"])
    ]
    tables = {"calendar_entries": calendar, "gps_fixes": fixes * 2}
    actual = run("calendar_attendance", "entry_id fixes status", **tables)
    assert actual == [(1, 2, "attended"), (2, 2, "missed"), (3, 0, "unknown")]


def test_free_slot_requires_30_minutes_within_same_day(run):
    spans = [
        (0, 1000),
        (100, 200),
        (2800, 3000),
        (4799, 5000),
        (MIDNIGHT, MIDNIGHT + 60),
    ]
    calendar = [
        make_calendar_entry(entry_id, *span) for entry_id, span in enumerate(spans)
    ]
    actual = run("free_slots", "free_from free_minutes", calendar_entries=calendar)
    assert actual == [(timestamp_at(1000), 30)]


def test_cooldown_expires_after_exactly_600_seconds_and_resets_on_urgent_notification(
    run,
):
    def make_reply(situation_id):
        decision = "notify_urgent" if situation_id == 4 else "notify"
        body = {
            "should_act": True,
            "decision": decision,
            "action_type": "context_warning",
        }
        body |= {"priority": "low", "confidence": 1, "reason": "", "message": ""}
        return {
            "reply_id": situation_id,
            "situation_id": situation_id,
            "body": json.dumps(body),
        }

    situations = [
        {
            "situation_id": n,
            "user_id": "ann",
            "timestamp_end": iso_timestamp_at(MIDNIGHT - 300 + second),
        }
        for n, second in enumerate([0, 599, 600, 600, 700, 1299, 1300])
    ]
    tables = {"situations": situations, "decision_replies": map(make_reply, range(7))}
    actual = run("notification_cooldown", "situation_id suppressed_by", **tables)
    assert [suppressed_by for _, suppressed_by in actual] == [
        None,
        0,
        None,
        2,
        None,
        4,
        None,
    ]


def test_decisions_are_compared_only_on_exactly_equal_features(run):
    def make_situation(situation_id, confidence=None, user_id="ann", **signals):
        key = {"situation_id": situation_id, "user_id": user_id}
        return {**key, "intent": {"confidence": confidence}, "signals": signals}

    def make_reply(situation_id, priority="low", should_act=False):
        # The model replies are synthetic.
        body = {"should_act": should_act, "decision": "ignore", "action_type": "none"}
        body |= {"priority": priority, "confidence": 1, "reason": "", "message": ""}
        return {
            "reply_id": situation_id,
            "situation_id": situation_id,
            "body": json.dumps(body),
        }

    situations = [
        make_situation(None),
        make_situation(0),
        make_situation(1, user_id=None),
        make_situation(1, user_id="bob"),
        make_situation(2, 0.0),
        make_situation(3, -0.0),
        make_situation(4, float("nan")),
        make_situation(5, float("nan")),
        make_situation(6, float("inf")),
        make_situation(7, video_summary=""),
        make_situation(8, video_summary="null"),
        make_situation(9, video_summary="NULL"),
        make_situation(10, audio_summary=""),
        make_situation(11, 0.5),
        make_situation(12, 0.5),
        make_situation(13, 0.5),
        make_situation(14, 0.7),
    ]
    replies = [
        make_reply(situation_id, ("low", "high")[situation_id % 2])
        for situation_id in (*range(12), 13)
    ]
    replies += [
        make_reply(None),
        make_reply(12, "unheard of"),
        make_reply(14, should_act=True),
    ]
    tables = {"situations": situations * 2, "decision_replies": replies * 2}
    actual = run(
        "decision_consistency",
        "situation_id contradictory group_size outcomes",
        **tables,
    )
    assert actual == [
        *((situation_id, False, 3, 2) for situation_id in (0, 1, 1)),
        *((situation_id, False, 2, 2) for situation_id in (2, 3, 4, 5)),
        (14, True, 1, 1),
    ]


def test_string_features_of_external_decisions_are_compared_bytewise(spark):
    # The synthetic locations are deliberately invalid UTF-8.
    column_exprs = dict.fromkeys(FEATURES, "NULL") | {
        "location": "string(if(id < 2, X'FE', X'FF'))"
    }
    column_exprs |= {
        "should_act": "false",
        "decision": "'ignore'",
        "action_type": "'none'",
    }
    column_exprs |= {
        "situation_id": "id",
        "priority": "if(id = 0, 'low', 'high')",
        "error": "NULL",
    }
    decisions_df = spark.range(3).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    assert sorted(decisions.find_inconsistencies(decisions_df).collect()) == [
        (0, False, 2, 2),
        (1, False, 2, 2),
    ]


def test_stationary_period_measures_distance_from_anchor_and_allows_30_minute_gap(run):
    track = [
        (0, 0),
        (1800, 99),
        (3600, -99),
        (3700, 101),
        (5501, 101),
        (7301, 101),
        (9100, 101),
    ]
    fixes = [make_fix_north(fix_id, *point) for fix_id, point in enumerate(track)]
    assert run("stationary_spells", "anchor_fix_id ended_at", gps_fixes=fixes) == [
        (0, timestamp_at(3600))
    ]


def test_travel_times_include_trips_up_to_two_hours_and_interpolate_median(run):
    fixes = [
        make_gps_fix(n, second, place_label=["home", "Gym"][n % 2], zone_type="private")
        for n, second in enumerate([0, 100, 7301, 14_501, 14_501])
    ]
    actual = run(
        "travel_times", "origin destination trips median_seconds", gps_fixes=fixes
    )
    assert actual == [("home", "gym", 2, 3650.0)]


def test_daily_distance_excludes_gps_jumps_long_gaps_and_midnight_crossings(run):
    track = [
        (0, 0),
        (1800, 100),
        (1810, 701),
        (1820, 1300),
        (MIDNIGHT - 1, 0),
        (MIDNIGHT, 5),
    ]
    fixes = [make_fix_north(fix_id, *point) for fix_id, point in enumerate(track)]
    actual = run("daily_distance", "fixes jumps metres", gps_fixes=fixes)
    assert actual == [(1, 0, 0), (5, 1, pytest.approx(699))]


def test_section_is_forward_filled_up_to_60_seconds_from_original_update(run):
    updates = [update(MIDNIGHT + offset) for offset in (-45, 30, 31)]
    updates += [
        update(
            MIDNIGHT - 30, audio={"timestamp": iso_timestamp_at(0), "transcript": "Hi."}
        )
    ]
    actual = run(
        "carry_forward_contexts", "context_id audio_age", context_updates=updates
    )
    assert [age for _, age in actual] == [None, 0, 60, None]


def test_event_is_late_once_its_topic_is_30_seconds_past_bucket_end(run):
    events = [
        ("video", 44),
        ("video", 0),
        ("video", 45),
        ("audio", 0),
        ("video", 14),
        ("video", 15),
    ]
    messages = [message(message_id, *event) for message_id, event in enumerate(events)]
    assert run(
        "late_events", "message_id missed_by_seconds", topic_messages=messages
    ) == [(4, 0)]


def test_partial_context_is_completed_after_restart(run):
    messages = [
        message(1, "video", 0),
        message(2, "audio", 14),
        message(3, "video", 15),
    ]
    messages += [message(4, "audio", 30)]
    actual = run(
        "resume_contexts", "context_id first_run last_run", topic_messages=messages
    )
    assert actual == [
        (context_id(0), 1, 2),
        (context_id(15), 1, 1),
        (context_id(30), 2, 2),
    ]


def test_prunes_infrequent_objects_before_generating_itemsets(run, monkeypatch):
    original_checkpoint = patterns.checkpoint
    max_basket_sizes = []

    def record_max_basket_size(baskets_df):
        max_basket_sizes.append(baskets_df.selectExpr("max(size(basket))").first()[0])
        return original_checkpoint(baskets_df)

    monkeypatch.setattr(patterns, "checkpoint", record_max_basket_size)
    extra_objects = [[], ["pen"], [f"thing {n}" for n in range(3000)]]
    updates = [
        update(15 * n, vision={"objects": ["cup", "desk", *x]})
        for n, x in enumerate(extra_objects)
    ]
    updates = [row | {"location": {"zone_type": "work"}} for row in updates]
    actual = run("frequent_object_sets", "objects contexts", context_updates=updates)
    assert (actual, max_basket_sizes) == ([(["cup", "desk"], 3)], [3002, 2])
