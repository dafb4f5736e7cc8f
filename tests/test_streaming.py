"""Streaming results must match batch results regardless of batching, restarts and replays."""

from __future__ import annotations

import json
import random
from collections import Counter
from functools import partial
from itertools import count, cycle

import pytest
from pyspark.errors import StreamingQueryException

from senseweave.inference.models import LiveModel
from senseweave.operators.rules import INLINE_RULES_SETTING
from senseweave.plans.catalog import JOBS
from senseweave.plans.streams import USER_SETTING
from senseweave.sources.sinks import BatchLog
from senseweave.sources.storage import StoragePath
from senseweave.sources.tables import read_table, stream_table
from senseweave.sources.topics import FileTopics
from senseweave.streaming import contexts
from senseweave.streaming.runner import STATE_DEFAULTS, StreamJob
from senseweave.streaming.watermark import Watermark
from tests.building import (
    append_parquet_file,
    timestamp_at,
    context_id,
    message,
    make_notifying_model,
    iso_timestamp_at,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_reference_sql

# Maps each order-independent job to the reference SQL file for its expected final result.
ORDER_INDEPENDENT_JOBS = {
    "stream_contexts": "fuse_contexts",
    "stream_cue_trends": "stream_cue_trends",
    "stream_decisions": "stream_decisions",
    "stream_feed_outages": "stream_feed_outages",
    "stream_hazard_alerts": "stream_hazard_alerts",
    "stream_latest_state": "stream_latest_state",
    "stream_question_scenes": "stream_question_scenes",
    "stream_wear_sessions": "stream_wear_sessions",
    "run_producers": "run_producers",
}
STREAMED_TABLES = ("topic_messages", "situations", "media_files", "gps_fixes")


def run_incrementally(job, tables, base_dir, shuffle=True, instalments=3):
    """Append to the streamed tables in chunks, restarting ``job`` after each chunk."""
    static_tables = {
        name: rows for name, rows in tables.items() if name not in STREAMED_TABLES
    }
    data_dir = write_tables(base_dir / "in", **static_tables)
    for index in range(instalments):
        for name in STREAMED_TABLES:
            rows = list(tables[name])
            if shuffle:
                random.Random(0).shuffle(rows)
            size = -(-len(rows) // instalments)
            append_parquet_file(
                base_dir / "in", name, rows[index * size : (index + 1) * size]
            )
        result = job(data_dir, str(base_dir / "out"))
    return result


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_input_with_restarts_matches_reference(
    spark, awkward_tables, awkward_dir, tmp_path, side_by_side, name
):
    def check(name):
        result = run_incrementally(
            partial(JOBS[name], spark), awkward_tables, tmp_path / name
        )
        assert_matches_sql(result, ORDER_INDEPENDENT_JOBS[name], awkward_dir)

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    [
        "stream_wear_sessions",
        "stream_zone_changes",
        "stream_latest_state",
        "stream_decisions",
    ],
)
def test_recovers_from_crash_between_write_and_commit(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch, name
):
    original_append = BatchLog.append

    def write_and_crash(log, batch_df, batch_id):
        original_append(log, batch_df, batch_id)
        raise OSError("The machine went down.")

    def crash_then_resume(*dirs):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchLog, "append", write_and_crash)
            JOBS[name](spark, *dirs)
        return JOBS[name](spark, *dirs)

    result = run_incrementally(
        crash_then_resume, awkward_tables, tmp_path, False, instalments=2
    )
    assert_matches_sql(result, name, awkward_dir)


def test_deduplicates_messages_across_restarts(
    spark, awkward_tables, awkward_dir, tmp_path
):
    job = JOBS["stream_drop_resends"]
    result = run_incrementally(partial(job, spark), awkward_tables, tmp_path)
    assert_matches_sql(result.drop("message_id"), "distinct_events", awkward_dir)
    payloads = {
        row["message_id"]: row["payload"] for row in awkward_tables["topic_messages"]
    }
    assert all(payloads[row.message_id] == row.payload for row in result.collect())


def test_partial_context_is_emitted_immediately_and_updated_by_late_data(
    spark, tmp_path
):
    late_audio = message(3, "audio", 5, transcript="hello") | {
        "arrived_at": timestamp_at(2 * 86_400)
    }
    messages = [
        message(1, "video", 0, objects=["cup"]),
        message(2, "video", 86_400),
        late_audio,
    ]
    updates_df = JOBS["context_update_sink"](
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    actual_df = updates_df.select(
        "update_id", "context_id", "vision.objects", "audio.transcript"
    )
    assert sorted(actual_df.collect()) == [
        (0, context_id(0), ["cup"], None),
        (1, context_id(86_400), [], None),
        (2, context_id(0), ["cup"], "hello"),
    ]


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", topic_messages=[message(1, "video", 0)])

    def run():
        df = JOBS["stream_contexts"](
            spark, data_dir, str(tmp_path), "latest", bucket_seconds=60
        )
        return [row.context_id for row in df.collect()]

    assert run() == []
    no_timestamp = message(3, "audio", 0, timestamp=None)
    append_parquet_file(
        tmp_path / "in", "topic_messages", [message(2, "audio", 119), no_timestamp]
    )
    assert run() == run() == [context_id(60)]
    assert contexts.ContextLog(spark, StreamJob(str(tmp_path))).updates().count() == 1
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).first().reason
        == "no_timestamp"
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_stage_output_is_valid_input_for_next_stage(spark, awkward_dir, tmp_path):
    topics_dir = str(tmp_path / "published")
    contexts_dir = str(tmp_path / "built")
    JOBS["run_producers"](spark, awkward_dir, topics_dir)
    fused_count = assert_matches_sql(
        JOBS["fuse_contexts"](spark, topics_dir), "fuse_contexts", topics_dir
    )
    assert fused_count == len(run_reference_sql("media_to_contexts", awkward_dir))

    JOBS["stream_contexts"](spark, topics_dir, contexts_dir)
    compacted_df = JOBS["compact_context_updates"](spark, contexts_dir).drop(
        "bucket_start", "versions"
    )
    assert_matches_sql(compacted_df, "fuse_contexts", topics_dir)


def test_streams_messages_partitioned_by_topic(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    messages_df.write.partitionBy("topic").parquet(
        str(tmp_path / "topic_messages.parquet")
    )
    assert_matches_sql(
        JOBS["stream_contexts"](spark, str(tmp_path)), "fuse_contexts", awkward_dir
    )


def test_unkeyed_feeds_use_configured_user_id(spark, configure, tmp_path):
    configure(USER_SETTING, "grandma")
    messages = [message(1, "video", 0, "ann"), message(2, "audio", 0, "bob")]
    df = JOBS["stream_contexts_unkeyed"](
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert df.select("user_id").collect() == [("grandma",)]


def test_watermark_evicts_closed_buckets_and_persists_across_restarts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    job = StreamJob(str(tmp_path))
    global_watermark = Watermark(per_topic=False)
    for index, second in enumerate([1500, 1800, 2100, 1501]):
        append_parquet_file(
            tmp_path / "in", "topic_messages", [message(index, "video", second)]
        )
        messages_df = stream_table(spark, data_dir, "topic_messages")
        query = contexts.start_final_contexts(
            messages_df, job, watermark=global_watermark
        )
        query.awaitTermination()
    final_df = contexts.read_final_contexts(spark, job).select("context_id", "events")
    assert sorted(final_df.collect()) == [(context_id(1500), 1), (context_id(1800), 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_buckets_stay_open_while_a_topic_has_no_events(spark, tmp_path):
    messages = [
        message(n, topic, 600 * n) for n, topic in enumerate(["video", "audio"] * 3)
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages)
    assert JOBS["stream_final_contexts"](spark, data_dir).isEmpty()


def test_dropped_late_events_are_counted_individually(spark, tmp_path):
    on_time = [
        message(n, topic, 45) for n, topic in enumerate(["video", "audio", "location"])
    ]
    late_messages = [
        message(n, "video", s) for n, s in enumerate([14, 14, 0, 15], start=10)
    ]
    messages = [message(9, "audio", 0), *on_time]
    messages += [row | {"arrived_at": timestamp_at(86_400)} for row in late_messages]
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    for _ in range(2):
        (context,) = JOBS["stream_final_contexts"](
            spark, data_dir, str(tmp_path)
        ).collect()
        assert (context.context_id, context.vision.timestamp) == (context_id(0), None)
    reports_df = spark.read.parquet(str(tmp_path / "dropped_events"))
    assert (
        reports_df.select("watermark", "dropped_events").collect()
        == [(timestamp_at(15), 3)] * 2
    )


def test_resumed_replay_emits_pending_closed_buckets(spark, configure, tmp_path):
    later_messages = [
        message(n, topic, 45) for n, topic in enumerate(["video", "audio", "location"])
    ]
    data_dir = write_tables(
        tmp_path / "in", topic_messages=[message(9, "audio", 0), *later_messages]
    )

    def run(no_data_batches_enabled):
        configure(
            "spark.sql.streaming.noDataMicroBatches.enabled", no_data_batches_enabled
        )
        return JOBS["stream_final_contexts"](spark, data_dir, str(tmp_path)).count()

    assert [run(False), run(True), run(True)] == [0, 1, 1]


def test_interrupted_replay_matches_reference_after_resume(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_move_to = StoragePath.move_to
    move_counter = count()

    def fail_on_third_move(source, target):
        if next(move_counter) == 2:
            raise OSError("The machine went down.")
        original_move_to(source, target)

    monkeypatch.setattr(StoragePath, "move_to", fail_on_third_move)
    with pytest.raises(OSError):
        JOBS["stream_final_contexts"](spark, awkward_dir, str(tmp_path))
    resumed_df = JOBS["stream_final_contexts"](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, "stream_final_contexts", awkward_dir)


def test_producer_failure_does_not_stop_other_producers(spark, awkward_dir, tmp_path):
    def fail_to_connect():
        raise RuntimeError("No such model.")

    with pytest.raises(StreamingQueryException):
        JOBS["run_producers"](
            spark, awkward_dir, str(tmp_path), LiveModel(fail_to_connect)
        )
    locations_df = spark.read.parquet(
        str(tmp_path / "topic_messages.parquet/feed=location_stream")
    )
    assert locations_df.count() == len(
        run_reference_sql("produce_location_events", awkward_dir)
    )

    resumed_df = JOBS["run_producers"](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, "run_producers", awkward_dir)


def test_gps_fix_replay_is_idempotent_without_a_journal(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = FileTopics.publish

    def publish_and_crash(topics, *args):
        original_publish(topics, *args)
        raise OSError("The machine went down.")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileTopics, "publish", publish_and_crash)
        JOBS["run_producers"](spark, awkward_dir, str(tmp_path))
    resumed_df = JOBS["run_producers"](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, "run_producers", awkward_dir)
    assert {path.name for path in tmp_path.glob("journal/*")} == {
        "video_stream",
        "audio_stream",
    }


def test_live_assistant_emits_one_decision_per_closed_situation(spark, tmp_path):
    def messages_at(second, place, objects):
        return [
            message(second, "video", second, objects=objects),
            message(second + 1, "audio", second),
            message(second + 2, "location", second, place_label=place),
        ]

    lesson = {
        "entry_id": 1,
        "user_id": "ann",
        "calendar_event": "lesson",
        "starts_at": timestamp_at(1500),
    }
    messages = [
        *messages_at(0, "home", ["Bag"]),
        *messages_at(900, "home", ["bag", "keys"]),
    ]
    data_dir = write_tables(
        tmp_path / "in", topic_messages=messages, upcoming_entries=[lesson]
    )

    def run():
        outbox_df = JOBS["contexts_to_decisions"](
            spark, data_dir, str(tmp_path), make_notifying_model()
        )
        payloads = (
            (row.timestamp_end, json.loads(row.message)) for row in outbox_df.collect()
        )
        return sorted(
            (end, msg["keys_present"], msg["time_to_event_min"])
            for end, msg in payloads
        )

    first = (iso_timestamp_at(300), "false", 20)
    assert run() == [first]
    append_parquet_file(
        tmp_path / "in",
        "topic_messages",
        messages_at(1200, "street", []) + messages_at(1800, "", []),
    )
    assert run() == [
        first,
        (iso_timestamp_at(1200), "true", 5),
        (iso_timestamp_at(1500), "false", 0),
    ]

    lines = [
        line for path in tmp_path.glob("outbox/*/*/*.json") for line in path.open()
    ]
    assert Counter(json.loads(line)["user_id"] for line in lines) == {"ann": 3}


def test_idle_topic_keeps_situations_open_unless_watermark_is_global(spark, tmp_path):
    messages = [message(1, "audio", 0), message(2, "audio", 3600)]
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    for per_topic, expected_decisions in ((True, 0), (False, 1)):
        output_dir = f"{tmp_path}/{per_topic}"
        watermark = Watermark(per_topic=per_topic)
        outbox_df = JOBS["contexts_to_decisions"](
            spark, data_dir, output_dir, make_notifying_model(), watermark
        )
        assert outbox_df.count() == expected_decisions
        assert (
            spark.read.parquet(f"{output_dir}/open_situations").count()
            == 2 - expected_decisions
        )


@pytest.mark.parametrize("stop_after", [1, 2])
def test_max_event_time_per_topic_survives_restart(
    spark, tmp_path, monkeypatch, stop_after
):
    daily_events = [
        [("video", 1000), ("audio", 1000), ("location", 100)],
        [("location", 1000)],
    ]
    messages = [
        message(10 * day + index, topic, second)
        | {"arrived_at": timestamp_at(day * 86_400)}
        for day, events in enumerate([*daily_events, [("video", 500)]])
        for index, (topic, second) in enumerate(events)
    ]
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    original_move_to = StoragePath.move_to
    move_counter = count()

    def fail_on_nth_move(source, target):
        if next(move_counter) == stop_after:
            raise OSError("The machine went down.")
        original_move_to(source, target)

    monkeypatch.setattr(StoragePath, "move_to", fail_on_nth_move)
    with pytest.raises(OSError):
        JOBS["stream_final_contexts"](spark, data_dir, str(tmp_path))
    resumed_df = JOBS["stream_final_contexts"](spark, data_dir, str(tmp_path))
    assert resumed_df.select("user_id", "context_id").collect() == [
        ("ann", context_id(90))
    ]
    assert spark.read.parquet(f"{tmp_path}/dropped_events").first().dropped_events == 1


def test_streams_resume_when_rules_cross_inline_limit_in_either_direction(
    spark, configure, awkward_tables, awkward_dir, tmp_path
):
    def restart(name, limits, *dirs):
        configure(INLINE_RULES_SETTING, next(limits))
        return JOBS[name](spark, *dirs)

    for name in ("stream_cue_trends", "stream_hazard_alerts", "stream_question_scenes"):
        job = partial(restart, name, cycle([2000, 0]))
        result = run_incrementally(job, awkward_tables, tmp_path / name)
        assert_matches_sql(result, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_cue_trends",
        "stream_feed_outages",
        "stream_question_scenes",
        "stream_wear_sessions",
    ],
)
def test_late_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    original_read_folders = BatchLog.read_folders
    read_calls = []

    def spy_read_folders(log, folders):
        read_calls.append(folders)
        return original_read_folders(log, folders)

    def check(name):
        # Synthetic speech events around noon on three consecutive days.
        seconds = [
            day * 86_400 + 45_000 + 15 * step for day in range(3) for step in range(5)
        ]
        messages = [
            message(second, "audio", second, transcript="Where?") for second in seconds
        ]
        term = dict(
            term_id=1, modality="audio", cue="question", cue_rank=1, term="where"
        )
        data_dir = write_tables(
            tmp_path / name, topic_messages=messages, cue_terms=[term]
        )
        JOBS[name](spark, data_dir, f"{data_dir}/out")
        late_video = message(1, "video", seconds[7], scene_description="A desk.")
        append_parquet_file(
            tmp_path / name,
            "topic_messages",
            [late_video, messages[7] | {"message_id": 2}],
        )
        assert_matches_sql(
            JOBS[name](spark, data_dir, f"{data_dir}/out"), name, data_dir
        )

        *_, late_batch_folders, _ = [
            folders for folders in read_calls if name in "".join(folders)
        ]
        assert len(late_batch_folders) == 1

    monkeypatch.setattr(BatchLog, "read_folders", spy_read_folders)
    side_by_side(check)


def test_latest_contexts_are_read_from_snapshots_and_subsequent_batches(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(contexts, "SNAPSHOT_EVERY", 2)
    latest_df = run_incrementally(
        partial(JOBS["stream_contexts"], spark), awkward_tables, tmp_path
    )
    assert_matches_sql(latest_df, "fuse_contexts", awkward_dir)
    assert all(
        "/latest/" in file or "/batch=2/" in file for file in latest_df.inputFiles()
    )
