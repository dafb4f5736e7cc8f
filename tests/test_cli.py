"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from senseweave import cli
from senseweave.inference.models import LiveModel
from senseweave.plans.catalog import JOBS
from senseweave.sources.tables import BATCH_BYTES_SETTING
from senseweave.streaming.contexts import ContextLog
from senseweave.streaming.runner import StreamJob
from tests.building import (
    append_parquet_file,
    make_gps_fix,
    message,
    make_notifying_model,
    write_tables,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_lists_every_job_with_description(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        JOBS
    )


def test_writes_result_to_output_directory(run, spark, awkward_dir, tmp_path):
    run("run", "free_slots", data=awkward_dir, output=tmp_path / "slots")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "slots")), "free_slots", awkward_dir
    )


def test_final_contexts_and_notifications_respect_pace_option(
    run, spark, tmp_path, monkeypatch
):
    # The transcript is synthetic. Only one topic has messages.
    messages = [
        message(1, "audio", 0, transcript="An alarm rings."),
        message(2, "audio", 330),
    ]
    write_tables(tmp_path, topic_messages=messages)
    options = {"topics": tmp_path / "topic_messages.parquet", "pace": "fastest"}
    run("build-contexts", **options, sink="final", output=tmp_path / "out")
    calendar_path = tmp_path / "calendar_entries.parquet"
    with pytest.raises(SystemExit, match="live model"):
        run("notify", **options, calendar=calendar_path, output=tmp_path / "out")
    monkeypatch.setattr(cli, "configured_model", lambda *_: make_notifying_model())
    run("notify", **options, calendar=calendar_path, output=tmp_path / "out")

    assert spark.read.parquet(str(tmp_path / "out" / "final_contexts")).count() == 1
    assert (
        "An alarm rings."
        in spark.read.json(str(tmp_path / "out" / "outbox")).first().message
    )


def test_services_build_contexts_from_input_directories_end_to_end(
    run, spark, tmp_path, monkeypatch
):
    # A synthetic model reply shared by all tasks.
    reply = json.dumps(
        {"scene_description": "A desk.", "transcript": "Hello.", "confidence": 1}
    )
    monkeypatch.setattr(
        cli, "configured_model", lambda *_: LiveModel(lambda: lambda call: reply)
    )
    media_path = tmp_path / "media"
    topics_path = tmp_path / "topics"
    media_path.mkdir()
    for name in ("a.jpg", "b.wav"):
        (media_path / name).write_bytes(b"x")
    append_parquet_file(
        tmp_path, "gps_fixes", [make_gps_fix(1, 0, place_label="office")]
    )

    inputs = {
        "images": media_path,
        "audio": media_path,
        "fixes": tmp_path / "gps_fixes.parquet",
    }
    run(
        "produce",
        **inputs,
        user="ann",
        topics=topics_path,
        output=tmp_path / "producers",
    )
    run("build-contexts", topics=topics_path, output=tmp_path / "builder")
    run("guard", images=media_path, output=tmp_path / "guard")
    assert (
        spark.read.parquet(f"{tmp_path}/guard/quarantine").first().error
        == "missing:alert"
    )

    contexts_df = ContextLog(spark, StreamJob(str(tmp_path / "builder"))).latest()
    fields = (
        "user_id",
        "vision.scene_description",
        "audio.transcript",
        "location.place_label",
    )
    actual = contexts_df.selectExpr(*(f"max({field})" for field in fields)).first()
    assert actual == ("ann", "A desk.", "Hello.", "office")


def test_backlog_is_not_split_into_batches_for_watermarked_query(
    run, spark, configure, tmp_path
):
    configure(BATCH_BYTES_SETTING, 1)
    for second in (4500, 3000, 1500, 0):
        append_parquet_file(
            tmp_path, "topic_messages", [message(second, "video", second)]
        )
    topics_path = tmp_path / "topic_messages.parquet"
    run(
        "build-contexts",
        topics=topics_path,
        pace="fastest",
        sink="final",
        output=tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/final_contexts").count() == 3


def test_console_sink_does_not_truncate_large_batch(run, spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path, "topic_messages", [message(n, "video", 15 * n) for n in range(1500)]
    )
    topics_path = tmp_path / "topic_messages.parquet"
    run("build-contexts", topics=topics_path, sink="console", output=tmp_path / "out")
    printed_ids = {
        json.loads(line)["context_id"] for line in capsys.readouterr().out.splitlines()
    }
    assert (
        len(printed_ids)
        == ContextLog(spark, StreamJob(f"{tmp_path}/out")).latest().count()
        == 1500
    )
