"""Test live model inference on executors. All media, responses and keys are synthetic."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections import Counter
from email import message_from_bytes
from urllib.error import HTTPError, URLError

import pytest

from senseweave.inference import endpoint, tasks
from senseweave.inference.endpoint import Endpoint, configured_model
from senseweave.inference.models import LiveModel, Request
from senseweave.operators import media
from senseweave.operators.situations import FEATURES
from senseweave.plans.catalog import JOBS
from senseweave.plans.defaults import stored_decision_model, stored_verdict_model
from senseweave.streaming.guard import FolderSafetyMonitor
from tests.building import (
    append_parquet_file,
    timestamp_at,
    make_input_df,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_reference_sql,
)


def make_media_file(file_id, file_path, content, user_id="ann"):
    return {
        "file_id": file_id,
        "user_id": user_id,
        "modality": "audio" if file_path.endswith(".wav") else "vision",
        "file_path": file_path,
        "modified_at": timestamp_at(file_id),
        "content": content,
    }


def make_logging_model(log_dir, handler, **options):
    """Create a live model that writes one file per call so tests can count calls across workers."""
    log_dir.mkdir(exist_ok=True)

    def backend(request):
        (log_dir / f"{request.key}#{uuid.uuid4()}").touch()
        return handler(request)

    return LiveModel(lambda: backend, backoff_seconds=0, **options)


def calls(log_dir):
    return Counter(path.name.partition("#")[0] for path in log_dir.iterdir())


def test_images_are_processed_once_and_failures_are_isolated(spark, tmp_path):
    def describe(request):
        header, _, encoded = request.content.partition(",")
        image = base64.b64decode(encoded).decode()
        if image == "throttled":
            raise ConnectionError("Too many requests")
        if image == "refused":
            raise ValueError("Not a picture")
        valid_response = json.dumps(
            {"objects": [image], "scene_description": header, "confidence": 2}
        )
        return {"chatty": "Sure!", "number": 7, "surrogate": "\ud83d"}.get(
            image, valid_response
        )

    contents = [
        b"cup",
        b"throttled",
        b"refused",
        b"chatty",
        b"number",
        b"surrogate",
        b"",
        None,
    ]
    files = [
        make_media_file(file_id, "a.png", content)
        for file_id, content in enumerate(contents)
    ]
    data_dir = write_tables(
        tmp_path / "in", media_files=[*files, make_media_file(9, "a.txt", b"cup")]
    )
    model = make_logging_model(tmp_path / "calls", describe)

    for _ in range(2):
        (event,) = JOBS["produce_vision_events"](
            spark, data_dir, str(tmp_path), model
        ).collect()
        assert event[3:] == (
            "2024-01-01T00:00:15",
            ["cup"],
            "data:image/png;base64",
            1.0,
            "a.png",
        )
    assert calls(tmp_path / "calls") == {
        f"describe:{n}": 3 if n == 1 else 1 for n in range(6)
    }

    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "video_stream"))
    rows_by_id = {row.input_id: row for row in quarantined_df.collect()}
    expected_reasons = (
        ["no_reply"] * 2 + ["not_json"] + ["no_reply"] * 2 + ["no_content"] * 2
    )
    assert [rows_by_id[file_id].reason for file_id in range(1, 8)] == expected_reasons
    assert "Not a picture" in rows_by_id[2].detail and rows_by_id[3].detail == "Sure!"


def test_transcript_is_stripped_for_summary_and_verbatim_for_safety_check(spark):
    speech_model = LiveModel(
        lambda: lambda request: f" {request.file_name} says {request.content.decode()}\n"
    )

    def echo(request):
        text = f"<{request.content}>"
        return json.dumps(
            {"transcript": text, "alert": False, "status": text, "confidence": 1}
        )

    text_model = LiveModel(lambda: echo, partitions=2)
    files_df = make_input_df(
        spark,
        "media_files",
        [make_media_file(1, "a.wav", b"hi"), make_media_file(2, "b.wav", b"\xff")],
    )

    transcribed, failed = (
        media.summarize_clips(files_df, speech_model, text_model)
        .orderBy("file_id")
        .collect()
    )
    assert transcribed.summary == "<a.wav says hi>"
    assert failed.error == "no_transcript" and "UnicodeDecodeError" in failed.failure
    verdict = (
        media.judge_clips(files_df, speech_model, text_model)
        .filter("file_id = 1")
        .first()
    )
    assert verdict.status == "< a.wav says hi\n>"


def test_inference_is_cached_by_content_across_runs(spark, tmp_path):
    files = [
        make_media_file(5, "a.jpg", b"x"),
        make_media_file(3, "b.jpg", b"x", "bob"),
        make_media_file(4, "c.wav", b"x"),
    ]
    files += [make_media_file(6, "d.jpg", b"\xff"), make_media_file(7, "e.jpg", None)]
    model = make_logging_model(
        tmp_path / "calls", lambda request: request.content.decode().upper()
    )

    def run_job(run_name, rows):
        data_dir = write_tables(tmp_path / run_name, media_files=rows)
        return sorted(
            JOBS["reuse_inference"](spark, data_dir, str(tmp_path), model).collect()
        )

    first_result = run_job("first", files)
    assert first_result == [
        (3, "vision", 3, "X", None),
        (4, "audio", 4, "X", None),
        (5, "vision", 3, "X", None),
        (6, "vision", 6, None, "model_failed"),
        (7, "vision", None, None, "no_content"),
    ]
    second_result = run_job(
        "second",
        [*files, make_media_file(8, "f.jpg", b"x"), make_media_file(9, "g.jpg", b"y")],
    )
    assert second_result == [
        *first_result,
        (8, "vision", 3, "X", None),
        (9, "vision", 9, "Y", None),
    ]
    expected_calls = {"analyse:3": 1, "analyse:4": 1, "analyse:6": 2, "analyse:9": 1}
    assert calls(tmp_path / "calls") == expected_calls


def test_reuse_inference_defaults_to_checksum_model(spark, awkward_dir):
    accepted_files = sorted(
        run_reference_sql("accepted_files", awkward_dir), key=lambda row: row["file_id"]
    )
    min_file_ids, expected = {}, []
    for row in accepted_files:
        file_id = row["file_id"]
        modality = row["modality"]
        content = row["content"]
        canonical_id = (
            None
            if content is None
            else min_file_ids.setdefault((modality, content), file_id)
        )
        checksum = hashlib.sha256(content).hexdigest() if content else None
        error = {None: "no_content", b"": "model_failed"}.get(content)
        expected.append((file_id, modality, canonical_id, checksum, error))
    assert sorted(JOBS["reuse_inference"](spark, awkward_dir).collect()) == expected


def test_features_round_trip_through_decision_requests(spark, awkward_dir, tmp_path):
    rows = JOBS["decision_requests"](spark, awkward_dir, str(tmp_path)).collect()
    contexts = []
    for row in rows:
        request = json.loads(row.request)
        assert list(request) == ["context", "instruction"] and "\n" not in row.request
        assert row.known_features == sum(
            v is not None for v in request["context"].values()
        )
        contexts.append({"situation_id": row.situation_id, **request["context"]})
    assert_same_rows(contexts, run_reference_sql("flatten_situations", awkward_dir))
    preview_rows = (
        JOBS["decision_request"](spark, awkward_dir).drop("user_id").collect()
    )
    assert sorted(preview_rows) == sorted(row[:2] for row in rows)

    output_text = "".join(
        path.read_text("utf-8") for path in (tmp_path / "requests").glob("*.json")
    )
    assert output_text.count("\n") == len(rows) and "café" in output_text


def test_requests_serialize_non_finite_numbers_as_null(spark, tmp_path):
    situation = {
        "situation_id": 1,
        "user_id": "ann",
        "state": {"activity": {"value": "walking", "confidence": float("nan")}},
        "intent": {"confidence": float("-inf")},
    }
    data_dir = write_tables(tmp_path, situations=[situation])
    (row,) = JOBS["decision_requests"](spark, data_dir).collect()
    assert json.loads(row.request)["context"] == dict.fromkeys(FEATURES) | {
        "activity": "walking"
    }
    assert row.known_features == 1


def test_decisions_are_written_as_unescaped_json_lines(spark, awkward_dir, tmp_path):
    output_df = JOBS["decision_json_sink"](spark, awkward_dir, str(tmp_path))
    lines = [row.line for row in output_df.collect()]
    decisions = run_reference_sql("decide_situations", awkward_dir)
    valid_decisions = [row for row in decisions if row["error"] is None]
    assert_same_rows(
        [json.loads(line) | {"error": None} for line in lines], valid_decisions
    )
    assert any("Prêt? 🚪" in line for line in lines)

    quarantined = collect_records(spark.read.parquet(str(tmp_path / "quarantine")))
    assert len(quarantined) == len(decisions) - len(valid_decisions)
    assert all(
        (row["body"] is None) == (row["error"] == "no_reply") for row in quarantined
    )


def test_endpoint_supports_chat_and_transcription_apis(monkeypatch):
    sent_requests = []

    def fake_post(url, headers, body):
        sent_requests.append((url, headers, body))
        return json.dumps(
            {"text": "heard", "choices": [{"message": {"content": "seen"}}]}
        ).encode()

    monkeypatch.setenv(endpoint.API_KEY_VARIABLE, "made-up-key")
    backend = Endpoint(
        "https://models.invalid/v1/", {"image": "eyes", "audio": "ears"}, fake_post
    )
    image_url = "data:image/png;base64,"
    assert backend(Request(tasks.DESCRIBE, "describe:1", image_url, "a.png")) == "seen"
    assert (
        backend(Request(tasks.TRANSCRIBE, "transcribe:2", b"\x00\xff", "b.wav"))
        == "heard"
    )

    (chat_url, chat_headers, chat_body), (audio_url, audio_headers, audio_body) = (
        sent_requests
    )
    assert chat_url == "https://models.invalid/v1/chat/completions"
    assert chat_headers["Authorization"] == "Bearer made-up-key"
    chat_body = json.loads(chat_body)
    assert (chat_body["model"], chat_body["temperature"]) == ("eyes", 0)
    assert chat_body["messages"][1]["content"][0]["image_url"] == {"url": image_url}

    assert audio_url == "https://models.invalid/v1/audio/transcriptions"
    header = f"Content-Type: {audio_headers['Content-Type']}\r\n\r\n".encode()
    model_part, file_part = message_from_bytes(header + audio_body).get_payload()
    assert model_part.get_payload() == "ears"
    assert (file_part.get_filename(), file_part.get_payload(decode=True)) == (
        "b.wav",
        b"\x00\xff",
    )


@pytest.mark.parametrize(
    ("problem", "raised"),
    [
        (HTTPError("", 429, "", None, None), ConnectionError),
        (HTTPError("", 503, "", None, None), ConnectionError),
        (URLError("no route"), ConnectionError),
        (HTTPError("", 400, "", None, None), HTTPError),
    ],
)
def test_only_transient_errors_are_retryable(monkeypatch, problem, raised):
    def raise_error(*_):
        raise problem

    monkeypatch.setattr(endpoint.request, "urlopen", raise_error)
    with pytest.raises(raised):
        endpoint.http_post("https://models.invalid", {}, b"")


def test_job_requires_config_only_for_live_models_it_calls(
    spark, configure, awkward_dir
):
    assert configured_model(spark) is None
    configure(f"{endpoint.SETTING_PREFIX}.text", "any")
    with pytest.raises(ValueError, match="model.url"):
        configured_model(spark)
    configure(f"{endpoint.SETTING_PREFIX}.url", "not an address")
    with pytest.raises(ValueError, match="model.image"):
        JOBS["describe_images"](spark, awkward_dir)
    decisions_df = JOBS["decide_with_model"](spark, awkward_dir)
    assert decisions_df.select("error").distinct().collect() == [("no_reply",)]
    for report in ("decision_report", "locate_safety_alerts"):
        assert_matches_sql(JOBS[report](spark, awkward_dir), report, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "answer_questions",
        "contexts_to_decisions",
        "decide_with_model",
        "write_meeting_minutes",
    ],
)
def test_missing_model_raises_without_fallback(spark, tmp_path, name):
    append_parquet_file(tmp_path, "situations", [])
    with pytest.raises(ValueError, match="There is no model"):
        JOBS[name](spark, str(tmp_path))


def test_reports_read_stored_model_responses(spark, awkward_dir, tmp_path):
    upstream_jobs = ("decide_situations", "audio_safety_alerts", "vision_safety_alerts")
    decision_dir, *verdict_dirs = output_dirs = [
        str(tmp_path / name) for name in upstream_jobs
    ]
    for name, output_dir in zip(upstream_jobs, output_dirs):
        JOBS[name](spark, awkward_dir, output_dir)
    for report, stored_model in (
        ("decision_report", stored_decision_model(spark, decision_dir)),
        ("locate_safety_alerts", stored_verdict_model(spark, *verdict_dirs)),
    ):
        assert_matches_sql(
            JOBS[report](spark, awkward_dir, stored_model), report, awkward_dir
        )


def test_safety_monitor_does_not_repeat_inference_or_alerts_after_crash(
    spark, tmp_path, monkeypatch
):
    def handle_request(request):
        if request.task.takes == "audio":
            return request.content.decode()
        text_fields = dict.fromkeys(
            ["hazard", "evidence", "recommended_action", "status"], "Made up."
        )
        return json.dumps(
            text_fields
            | {"alert": "!" in request.content, "urgency": "HIGH", "confidence": 1}
        )

    def write_file(relative_path, content):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)

    def run_job():
        model = make_logging_model(tmp_path / "calls", handle_request)
        result_df = JOBS["guard_media_folders"](
            spark, str(tmp_path), f"{tmp_path}/out", model=model
        )
        return sorted((*row[2:6], row.error) for row in result_df.collect())

    write_file("audio/ann/.cry.wav", b"Help!")
    write_file("vision/ann/empty.jpg", b"")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FolderSafetyMonitor, "_deliver", lambda *_: 1 / 0)
        run_job()
    write_file("vision/bob/_DSC0001.JPG", b"pixels")
    expected = [
        (".cry.wav", 5, 1, True, None),
        ("_DSC0001.JPG", 6, 2, False, None),
        ("empty.jpg", 0, 1, None, "no_content"),
    ]
    assert run_job() == run_job() == expected
    assert list(calls(tmp_path / "calls").values()) == [1, 1, 1]
    assert spark.read.json(f"{tmp_path}/out/outbox").select("user_id").collect() == [
        ("ann",)
    ]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1
