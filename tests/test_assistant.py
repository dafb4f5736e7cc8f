"""Tests for question answering, meeting minutes, search and decisions on synthetic transcripts."""

from __future__ import annotations

import json
import math

import pytest

from senseweave.inference.models import LiveModel
from senseweave.plans.catalog import JOBS
from tests.building import (
    timestamp_at,
    context_id,
    make_notifying_model,
    update,
    write_tables,
)
from tests.comparing import run_reference_sql

CUE_TERMS = [
    {
        "term_id": 1,
        "modality": "audio",
        "cue": "question",
        "cue_rank": 1,
        "term": "where",
    },
    {
        "term_id": 2,
        "modality": "audio",
        "cue": "question",
        "cue_rank": 1,
        "term": "what",
    },
    {
        "term_id": 3,
        "modality": "vision",
        "cue": "meeting",
        "cue_rank": 2,
        "term": "whiteboard",
    },
]


def make_speech_update(second, transcript, **sections):
    return update(
        second, audio={"transcript": transcript, "keywords": ["budget"]}, **sections
    )


@pytest.fixture
def echoing():
    """Return a stub model that echoes its input in a reply valid for both answers and minutes."""

    def echo(call):
        lines = json.loads(call.content).get("lines", [])
        minutes = {
            "summary": " ".join(lines),
            "decisions": lines,
            "action_items": [None, " "],
        }
        return json.dumps({"answer": call.content, "confidence": 1, **minutes})

    return LiveModel(lambda: echo)


def collect_evidence(spark, data_dir, model):
    answers = JOBS["answer_questions"](spark, data_dir, model).collect()
    return [json.loads(row.answer) for row in sorted(answers)]


def test_answer_evidence_excludes_other_users_and_future_events(
    spark, tmp_path, echoing
):
    def make_bottle_sighting(second, place, user_id="ann"):
        sections = {
            "vision": {"objects": ["Water Bottle"]},
            "location": {"place_label": place},
        }
        return update(second, user_id, **sections)

    updates = [
        make_speech_update(0, "Where is my water bottle?"),
        make_bottle_sighting(15, "home"),
        make_bottle_sighting(600, "gym"),
        make_bottle_sighting(900, "cafe", "bob"),
        make_speech_update(7200, "Where is my water bottle?"),
        make_bottle_sighting(7215, "office"),
        make_speech_update(9000, "What time is it?"),
        make_speech_update(
            9600, "What is this?", vision={"scene_description": "A fern."}
        ),
    ]
    data_dir = write_tables(tmp_path, context_updates=updates, cue_terms=CUE_TERMS)
    initial_evidence, bottle_evidence, time_evidence, scene_evidence = collect_evidence(
        spark, data_dir, echoing
    )
    assert initial_evidence["sightings"] == []
    assert bottle_evidence["sightings"] == [
        {
            "seen_at": "2024-01-01T00:10:00",
            "object_name": "water bottle",
            "place_label": "gym",
        }
    ]
    assert (time_evidence["asked_at"], scene_evidence["scene_description"]) == (
        "2024-01-01T02:30:00",
        "A fern.",
    )


def test_matches_object_names_regardless_of_length_case_or_punctuation(
    spark, tmp_path, echoing
):
    object_names = ["big red first aid kit", "kid's hat", "t-shirt"]
    question = "Where are my T-Shirt, the kid's hat and the big red first-aid kit?"
    updates = [
        update(0, vision={"objects": [*object_names, "big hat", "shirts", "?"]}),
        make_speech_update(15, question),
    ]
    data_dir = write_tables(tmp_path, context_updates=updates, cue_terms=CUE_TERMS)
    (evidence,) = collect_evidence(spark, data_dir, echoing)
    assert [
        sighting["object_name"] for sighting in evidence["sightings"]
    ] == object_names


def test_recorded_answers_are_matched_by_context_and_validated(spark, tmp_path):
    bodies = [
        "Sure!",
        {"answer": "Here.", "confidence": 1},
        {"answer": " ", "confidence": 1},
    ]
    bodies += [{"answer": "Here.", "confidence": 1.5}, None]
    replies = [
        {
            "reply_id": n,
            "user_id": "ann",
            "context_id": context_id(s),
            "body": b and json.dumps(b),
        }
        for n, (s, b) in enumerate(zip((0, 0, 15, 30, 45), bodies))
    ]
    tables = {
        "context_updates": [
            make_speech_update(second, "Where?") for second in (0, 15, 30, 45)
        ]
    }
    data_dir = write_tables(
        tmp_path, **tables, cue_terms=CUE_TERMS, question_replies=replies
    )
    assert [
        row[3:] for row in sorted(JOBS["answer_questions"](spark, data_dir).collect())
    ] == [
        ("Here.", 1.0, None),
        (None, None, "empty:answer"),
        (None, None, "range:confidence"),
        (None, None, "no_reply"),
    ]


def test_model_jobs_return_one_row_per_input_with_mostly_valid_replies(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    for job, reference_query, key in (
        ("answer_questions", "question_context", "context_id"),
        ("write_meeting_minutes", "meeting_sessions", "started_at"),
        ("decide_with_model", "decide_situations", "situation_id"),
    ):
        rows = JOBS[job](spark, data_dir).select("user_id", key, "error").collect()
        expected_keys = [
            (row["user_id"], row[key])
            for row in run_reference_sql(reference_query, data_dir)
        ]
        assert sorted(row[:2] for row in rows) == sorted(expected_keys)
        assert sum(row.error is None for row in rows) > 0.6 * len(rows)
    assert not JOBS["contexts_to_decisions"](spark, data_dir).isEmpty()


def test_long_texts_and_arrays_are_not_truncated(spark, tmp_path, echoing):
    filler_objects = [f"thing {n}" for n in range(50_000)]
    long_transcript = " ".join([*filler_objects, "so where are my keys?"])
    updates = [
        update(0, vision={"objects": [*filler_objects, "keys", "whiteboard"]}),
        make_speech_update(15, long_transcript),
    ]
    data_dir = write_tables(tmp_path, context_updates=updates, cue_terms=CUE_TERMS)
    cues = JOBS["primary_cue"](spark, data_dir).orderBy("context_id").collect()
    assert [row[2:] for row in cues] == [(None, "meeting"), ("question", None)]
    assert (
        len(collect_evidence(spark, data_dir, echoing)[0]["sightings"])
        == len(filler_objects) + 1
    )
    assert JOBS["search_contexts"](spark, data_dir, ["keys"]).count() == 2


def test_minutes_prompt_contains_exactly_the_meeting_transcript_lines(
    spark, tmp_path, echoing
):
    meeting_room = {"vision": {"objects": ["whiteboard"]}}
    updates = [
        make_speech_update(0, "Lunch?"),
        make_speech_update(15, "Ship on Friday?", **meeting_room),
        make_speech_update(30, "Agreed."),
        make_speech_update(45, "Cut the budget?", **meeting_room),
        *(
            make_speech_update(second, "Agreed.", **meeting_room)
            for second in (60, 180)
        ),
        make_speech_update(195, "I will go home."),
        *(update(second, **meeting_room) for second in range(9000, 9060, 15)),
    ]
    data_dir = write_tables(tmp_path, context_updates=updates, cue_terms=CUE_TERMS)
    minutes, silent_meeting = sorted(
        JOBS["write_meeting_minutes"](spark, data_dir, echoing).collect()
    )
    assert (minutes.started_at, minutes.ended_at) == (
        timestamp_at(15),
        timestamp_at(195),
    )
    assert minutes.summary == "Ship on Friday? Agreed. Cut the budget? Agreed. Agreed."
    assert silent_meeting[3:] == (0, None, [], [], "no_speech")


def test_three_hour_meeting_produces_one_row_with_all_lines(spark, tmp_path, echoing):
    lines = [f"Point {n}." for n in range(180)]
    updates = [
        make_speech_update(60 * n, line, vision={"objects": ["whiteboard"]})
        for n, line in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, context_updates=updates, cue_terms=CUE_TERMS)
    (minutes,) = JOBS["write_meeting_minutes"](spark, data_dir, echoing).collect()
    assert minutes[3:] == (3, " ".join(lines), lines, [], None)


def test_search_ranks_by_idf_and_accepts_arbitrary_queries(spark, tmp_path):
    updates = [
        make_speech_update(0, "Café noir"),
        make_speech_update(15, "cafe"),
        make_speech_update(30, "CAFÉ"),
        make_speech_update(45, "noir, noir"),
    ]
    data_dir = write_tables(
        tmp_path, context_updates=[*updates, make_speech_update(60, "noir")]
    )
    hits = JOBS["search_contexts"](
        spark, data_dir, ["noir' Café café", "?", "unheard"]
    ).collect()
    assert [row.context_id for row in sorted(hits)] == list(
        map(context_id, (0, 30, 60, 45))
    )
    assert min(hits).score == pytest.approx(math.log(1 + 5 / 2) + math.log(1 + 5 / 3))


def test_derived_situations_feed_the_decision_stage(spark, tmp_path):
    vision = {"timestamp": "2024-01-01T00:00:00", "objects": ["bag"]}
    updates = [update(0, vision=vision, location={"place_label": "home"})]
    meeting = {
        "entry_id": 1,
        "user_id": "ann",
        "starts_at": timestamp_at(300 + 20 * 60 + 59),
    }
    data_dir = write_tables(
        tmp_path / "in", context_updates=updates, calendar_entries=[meeting]
    )
    (situation,) = JOBS["contexts_to_situations"](
        spark, data_dir, str(tmp_path)
    ).collect()
    assert situation.time_to_event_min == 20

    (decision,) = JOBS["decide_with_model"](
        spark, str(tmp_path), make_notifying_model()
    ).collect()
    features = json.loads(decision.message)
    assert (features["keys_present"], features["time_to_event_min"]) == ("false", 20)
