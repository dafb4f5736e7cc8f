"""Tests for cleaning and validating model replies. All replies are synthetic."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from senseweave.operators import replies, summaries
from senseweave.schemas import NO_DANGER, NO_AUDIO_CONTEXT, NO_VISUAL_CONTEXT

ABSENT = object()

DECISION_REPLY = {
    "should_act": True,
    "decision": "notify",
    "action_type": "missing_item_alert",
    "priority": "high",
    "confidence": 0.75,
    "reason": " No keys. ",
    "message": "Vos clés!",
}
ALERT_REPLY = {
    "alert": True,
    "urgency": "HIGH",
    "hazard": "fire",
    "evidence": "Smoke.",
    "recommended_action": "Leave.",
    "confidence": 0.5,
}
DESCRIPTION_REPLY = {
    "objects": ["cup"],
    "scene_description": "A desk.",
    "confidence": 0.5,
}


def make_reply_json(reply, **overrides):
    return json.dumps({k: v for k, v in (reply | overrides).items() if v is not ABSENT})


def validate_replies(spark, operator, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body STRING")
    return {row.body: row for row in operator(df).collect()}


def clean_descriptions(rows):
    return summaries.clean_summaries(rows, F.lit("describe"))


def test_decision_validation_reports_first_error(spark):
    valid_body = make_reply_json(DECISION_REPLY)
    cases = {
        valid_body: None,
        make_reply_json(DECISION_REPLY, confidence=1, extra=[]): None,
        make_reply_json(
            DECISION_REPLY, should_act=False, decision="notify_urgent"
        ): None,
        make_reply_json(DECISION_REPLY, reason=ABSENT): "missing:reason",
        make_reply_json(DECISION_REPLY, reason=None): "type:reason",
        make_reply_json(DECISION_REPLY, reason=ABSENT, Reason="x"): "missing:reason",
        make_reply_json(
            DECISION_REPLY, should_act="true", message=ABSENT
        ): "type:should_act",
        make_reply_json(DECISION_REPLY, confidence="0.5"): "type:confidence",
        make_reply_json(DECISION_REPLY, confidence=True): "type:confidence",
        make_reply_json(DECISION_REPLY, decision="Notify", message=3): "type:message",
        make_reply_json(
            DECISION_REPLY, decision="Notify", priority="urgent"
        ): "enum:decision",
        make_reply_json(DECISION_REPLY, action_type="call"): "enum:action_type",
        make_reply_json(
            DECISION_REPLY, priority="urgent", confidence=2
        ): "enum:priority",
        make_reply_json(DECISION_REPLY, confidence=1.01): "range:confidence",
        valid_body.replace("0.75", "1e999"): "range:confidence",
        make_reply_json(DECISION_REPLY, confidence=float("nan")): "not_json",
        f"```json\n{valid_body}\n```": "not_json",
        f"{valid_body} Hope that helps!": "not_json",
        None: "no_body",
    }
    results = validate_replies(spark, replies.validate_decisions, cases)
    assert {body: row.error for body, row in results.items()} == cases
    assert {
        name: results[valid_body][name] for name in DECISION_REPLY
    } == DECISION_REPLY
    assert all(
        row[name] is None
        for row in results.values()
        if row.error
        for name in DECISION_REPLY
    )


def test_alert_flag_determines_which_fields_are_validated(spark):
    no_alert_body = make_reply_json(
        ALERT_REPLY, alert=False, status=NO_DANGER, urgency="whatever"
    )
    alert_body = make_reply_json(ALERT_REPLY, status=7)
    cases = {
        no_alert_body: None,
        alert_body: None,
        make_reply_json(ALERT_REPLY, alert=False): "missing:status",
        make_reply_json(ALERT_REPLY, alert="true"): "type:alert",
        make_reply_json(ALERT_REPLY, urgency="high"): "enum:urgency",
        make_reply_json(
            ALERT_REPLY, urgency="high", confidence=None
        ): "type:confidence",
        make_reply_json(ALERT_REPLY, confidence=85): "range:confidence",
    }
    results = validate_replies(spark, replies.validate_alerts, cases)
    assert {body: row.error for body, row in results.items()} == cases
    assert (results[no_alert_body].urgency, results[no_alert_body].status) == (
        None,
        NO_DANGER,
    )
    assert (results[alert_body].urgency, results[alert_body].status) == ("HIGH", None)


def test_descriptions_are_cleaned(spark):
    cases = {
        make_reply_json(
            DESCRIPTION_REPLY, objects=[" cup\n", "", "cup", 7, 7.0, None, True]
        ): (
            ["cup", "cup", "7", "7.0", "true"],
            "A desk.",
            0.5,
        ),
        make_reply_json(DESCRIPTION_REPLY, objects=ABSENT, confidence=1.7): (
            [],
            "A desk.",
            1.0,
        ),
        make_reply_json(DESCRIPTION_REPLY, scene_description="\xa0　", confidence=-2): (
            ["cup"],
            "",
            0.0,
        ),
        make_reply_json(DESCRIPTION_REPLY, scene_description=3, confidence="0.25"): (
            ["cup"],
            "3",
            0.25,
        ),
        make_reply_json(DESCRIPTION_REPLY, keywords="not mine"): (
            ["cup"],
            "A desk.",
            0.5,
        ),
    }
    cleaned = validate_replies(spark, clean_descriptions, cases)
    assert {
        b: (r["items"], r.summary, r.confidence) for b, r in cleaned.items()
    } == cases


def test_invalid_descriptions_are_flagged(spark):
    cases = {
        make_reply_json(DESCRIPTION_REPLY, objects=value): "bad_list"
        for value in (None, "ab", {})
    }
    cases |= {
        make_reply_json(DESCRIPTION_REPLY, scene_description=v): "bad_summary"
        for v in (ABSENT, None)
    }
    non_numeric_values = (ABSENT, None, True, "high", "NaN", "1f", "", [1])
    cases |= {
        make_reply_json(DESCRIPTION_REPLY, confidence=value): "bad_confidence"
        for value in non_numeric_values
    }
    assert {
        b: row.error
        for b, row in validate_replies(spark, clean_descriptions, cases).items()
    } == cases


def test_summary_limits_differ_by_modality_and_are_idempotent(spark):
    items = list("abcdefg")
    input_rows = [
        ("describe", "", items),
        ("describe", "A wall.", []),
        ("summarize", "", items),
        ("summarize", "Talk.", items),
        ("summarize", "Talk.", ["a"]),
    ]
    df = spark.createDataFrame(
        input_rows, "task STRING, summary STRING, items ARRAY<STRING>"
    )
    first_pass_df = summaries.enforce_summary_limits(df)
    assert first_pass_df.drop("task").collect() == [
        (NO_VISUAL_CONTEXT, items[:6], True, False),
        ("A wall.", [], False, True),
        (NO_AUDIO_CONTEXT, [], True, False),
        ("Talk.", items[:5], True, False),
        ("Talk.", ["a"], False, True),
    ]
    second_pass_df = summaries.enforce_summary_limits(first_pass_df)
    assert (
        second_pass_df.select(*df.columns).collect()
        == first_pass_df.select(*df.columns).collect()
    )
