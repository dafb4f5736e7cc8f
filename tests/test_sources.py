"""Tests for folder sources, topics and sinks."""

from __future__ import annotations

import json
import math
import os
import pickle
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from senseweave.inference.models import LiveModel
from senseweave.plans.catalog import JOBS
from senseweave.schemas import DEFAULT_USER_ID
from senseweave.sources.media import audio_folder, image_folder
from senseweave.sources.sinks import BatchLog, RevisionTable, write_table
from senseweave.sources.storage import shared_folder
from senseweave.sources.topics import KafkaTopics, from_kafka_records, to_kafka_records
from senseweave.streaming import journal
from senseweave.streaming.contexts import ContextLog, start_context_updates
from senseweave.streaming.runner import StreamJob
from tests.building import (
    append_parquet_file,
    make_gps_fix,
    make_input_df,
    message,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql

KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP"


def make_files(folder, *names):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(name.encode())


def make_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key STRING, value INT")


def test_folder_scan_matches_extensions_case_insensitively_and_skips_subfolders(
    spark, tmp_path
):
    images = ["a.jpg", "B.JPeG", "c d+%20.png", "e.webp", "_DSC0001.JPG", ".b.jpg"]
    make_files(
        tmp_path, *images, "f.gif", "g.M4A", "jpg", "sub/h.jpg", "folder.jpg/i.png"
    )
    rows = image_folder(spark, str(tmp_path)).read().collect()
    assert {row.file_path: row.content for row in rows} == {
        name: name.encode() for name in images
    }
    assert {row.user_id for row in rows} == {DEFAULT_USER_ID}
    assert audio_folder(spark, str(tmp_path)).read().select("file_path").collect() == [
        ("g.M4A",)
    ]


def test_folder_scan_infers_user_id_from_subfolder(spark, tmp_path):
    make_files(tmp_path, "ann/a.jpg", "bob/a.jpg", "bob/old/b.jpg", "stray.jpg")
    rows = image_folder(spark, str(tmp_path), user_id=None).read().collect()
    assert sorted(f"{row.user_id}/{row.file_path}" for row in rows) == [
        "ann/a.jpg",
        "bob/a.jpg",
    ]
    assert len({row.file_id for row in rows}) == 2


def test_rerun_publishes_backdated_and_hidden_files_and_quarantines_empty_files(
    spark, tmp_path
):
    # Stub the model with a synthetic reply.
    model = LiveModel(
        lambda: lambda call: '{"scene_description": "A desk.", "confidence": 1}'
    )

    def run_job():
        events_df = JOBS["produce_vision_events"](
            spark, "", str(tmp_path), model, f"{tmp_path}/in"
        )
        return sorted(row.media_ref for row in events_df.collect())

    make_files(tmp_path / "in", "a.jpg", "_DSC0001.JPG")
    (tmp_path / "in" / "empty.jpg").touch()
    assert run_job() == ["_DSC0001.JPG", "a.jpg"]
    make_files(tmp_path / "in", ".b.jpg")
    os.utime(tmp_path / "in" / ".b.jpg", (1_000_000_000, 1_000_000_000))
    assert run_job() == run_job() == [".b.jpg", "_DSC0001.JPG", "a.jpg"]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/video_stream")
    assert quarantined_df.select("reason").collect() == [("no_content",)]


def test_rerun_publishes_only_new_table_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "SNAPSHOT_EVERY", 2)
    for count in (1, 2, 3, 3):
        append_parquet_file(
            tmp_path / "in",
            "gps_fixes",
            [make_gps_fix(fix_id, 0) for fix_id in range(count)],
        )
        events_df = JOBS["produce_location_events"](
            spark, f"{tmp_path}/in", str(tmp_path)
        )
        assert events_df.count() == count


def test_missing_folder_raises_for_images_only(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    missing_dir = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError):
        JOBS["produce_vision_events"](spark, data_dir, image_dir=missing_dir)
    assert JOBS["produce_audio_events"](
        spark, data_dir, audio_dir=missing_dir
    ).isEmpty()


def test_events_are_published_as_json(spark, awkward_dir):
    def parse_payload(payload):
        """Parse a payload, restoring NaN latitudes serialized as strings because JSON has no NaN."""
        return json.loads(payload.replace('"latitude":"NaN"', '"latitude":NaN'))

    published = JOBS["topic_sink"](spark, awkward_dir).collect()
    for topic, job, id_column in (
        ("video_stream", "produce_vision_events", "file_id"),
        ("audio_stream", "produce_audio_events", "file_id"),
        ("location_stream", "produce_location_events", "fix_id"),
    ):
        events = [
            {
                id_column: row.message_id,
                "user_id": row.user_id,
                **parse_payload(row.payload),
            }
            for row in published
            if row.topic == topic
        ]
        assert_same_rows(events, run_reference_sql(job, awkward_dir))


def test_extreme_coordinates_round_trip_through_messages(spark, tmp_path):
    latitudes = [0.1 + 0.2, 5e-324, -1e308, math.inf]
    fixes = [
        make_gps_fix(fix_id, 0, latitude=value)
        for fix_id, value in enumerate(latitudes)
    ]
    events_df = JOBS["produce_location_events"](
        spark, write_tables(tmp_path, gps_fixes=fixes)
    )
    assert [row.latitude for row in events_df.orderBy("fix_id").collect()] == latitudes


def test_valid_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, awkward_tables, tmp_path
):
    quarantined_df = JOBS["quarantine_messages"](spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "messages" / "outcome=passed"))
    assert valid_df.filter("event_time IS NULL").isEmpty()
    assert valid_df.count() + quarantined_df.count() == len(
        awkward_tables["topic_messages"]
    )


def test_messages_round_trip_through_kafka_records(spark):
    sent = message(0, "audio", 0, "Zoë") | {"payload": '{"transcript": "été"}'}
    record = to_kafka_records(make_input_df(spark, "topic_messages", [sent])).first()
    records = [
        (key, record.value, sent["topic"], partition, offset, sent["arrived_at"])
        for key, partition, offset in [(record.key, 0, 0), (None, 1, 0), (None, 0, 1)]
    ]
    keyed, *unkeyed = from_kafka_records(
        spark.createDataFrame(records, KAFKA_SCHEMA)
    ).collect()
    assert keyed.asDict() == sent
    assert [row.user_id for row in unkeyed] == [DEFAULT_USER_ID] * 2
    assert keyed.message_id < unkeyed[0].message_id < unkeyed[1].message_id


def test_kafka_topics_publish_and_subscribe_through_the_connector(spark, tmp_path):
    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.folder = options["kafka.bootstrap.servers"]
            self.topic = options["topic"]

        def write(self, rows):
            for row in rows:
                record = (
                    bytes(row.key),
                    bytes(row.value),
                    self.topic,
                    0,
                    0,
                    datetime.now(),
                )
                Path(self.folder, f"{self.topic}.record").write_bytes(
                    pickle.dumps(record)
                )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert (
                options["startingOffsets"] == "earliest"
                and options["minPartitions"] == "4"
            )
            folder = options["kafka.bootstrap.servers"]
            topics = options["subscribe"].split(",")
            self.paths = [Path(folder, f"{topic}.record") for topic in topics]

        def initialOffset(self):
            return {"done": False}

        def read(self, start):
            records = [
                pickle.loads(path.read_bytes()) for path in self.paths if path.exists()
            ]
            return iter([] if start["done"] else records), {"done": True}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FolderBroker(DataSource):
        """Fake Spark Kafka connector that stores records in a local folder."""

        def schema(self):
            return KAFKA_SCHEMA

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def simpleStreamReader(self, schema):
            return Reader(self.options)

    spark.dataSource.register(FolderBroker)
    topics = KafkaTopics(
        spark, str(tmp_path), {"minPartitions": "4"}, connector="FolderBroker"
    )
    for sent in (
        message(1, "audio", 0, transcript="été"),
        message(2, "video", 5, objects=["cup"]),
    ):
        topics.publish(make_input_df(spark, "topic_messages", [sent]), sent["topic"], 0)

    job = StreamJob(str(tmp_path / "builder"))
    start_context_updates(topics.stream("earliest", job.folder), job).awaitTermination()
    contexts_df = (
        ContextLog(spark, job)
        .latest()
        .select("user_id", "audio.transcript", "vision.objects")
    )
    assert contexts_df.collect() == [("ann", "été", ["cup"])]


def test_existing_table_is_never_overwritten(spark, tmp_path):
    make_files(tmp_path, "precious.txt")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_batch_log_is_idempotent_and_ignores_uncommitted_attempts(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "key STRING, value INT")
    uncommitted_writer = make_key_value_df(spark, lost=0).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "batch=0" / "attempt=crashed"))
    assert log.read().isEmpty() and log.next_batch_id() == 0

    log.append(make_key_value_df(spark, a=1), 0)
    log.append(make_key_value_df(spark, replayed=1), 0)
    log.append(make_key_value_df(spark, b=2), 1)
    assert sorted(log.read_numbered().collect()) == [("a", 1, 0), ("b", 2, 1)]
    assert log.read([]).isEmpty()


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_revision_table_supports_time_travel(spark, tmp_path, snapshot_every):
    table_args = ("key STRING, value INT", ["key"], "ascii(key) % 2", snapshot_every)
    table = RevisionTable(spark, str(tmp_path), *table_args)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1), 0)
    table.replace(
        make_key_value_df(spark, a=1, b=1), make_key_value_df(spark, b=None, d=1), 1
    )
    table.replace(make_key_value_df(spark, c=1), make_key_value_df(spark), 2)
    table.upsert(make_key_value_df(spark, a=3), 3)
    assert [
        dict(table.read(before_batch).collect()) for before_batch in (0, 1, 2, 3, None)
    ] == [
        {},
        {"a": 1, "b": 1, "c": 1},
        {"b": None, "c": 1, "d": 1},
        {"b": None, "d": 1},
        {"a": 3, "b": None, "d": 1},
    ]


def test_partition_read_scans_few_files_regardless_of_history_length(spark, tmp_path):
    table = RevisionTable(
        spark, str(tmp_path), "key STRING, value INT", ["key"], "ascii(key)", 3
    )
    for batch_id in range(8):
        table.upsert(
            make_key_value_df(spark, a=batch_id, b=batch_id).coalesce(1), batch_id
        )
    partition_df = table.read(near=make_key_value_df(spark, a=0))
    assert partition_df.collect() == [("a", 7)] and len(partition_df.inputFiles()) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
