"""Test sensor fusion and the stored context table."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from senseweave.operators.fusion import build_contexts, find_conflicts
from senseweave.operators.messages import decode_events
from senseweave.plans import contexts as jobs
from senseweave.primitives import joins
from senseweave.schemas import MODALITIES, Modality
from senseweave.sources import context_table
from tests.building import (
    context_id,
    make_input_df,
    message,
    iso_timestamp_at,
    update,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_reference_sql,
)

SECONDS_PER_DAY = 86_400

MESSAGES = [
    message(1, "video", 0, objects=[], media_ref="a.jpg"),
    message(
        2, "video", 5, objects=["cup"], scene_description="desk", media_ref="b.jpg"
    ),
    message(3, "audio", 14, transcript="agenda"),
    message(4, "location", 15, place_label="office"),
    message(5, "audio", 0, timestamp="garbage", transcript="lost"),
]


def events(spark, messages):
    return decode_events(make_input_df(spark, "topic_messages", messages))


def test_fields_are_fused_independently(spark):
    first, second = collect_records(
        build_contexts(events(spark, MESSAGES)).orderBy("context_id")
    )
    assert (first["context_id"], second["context_id"]) == (
        "ctx_001704067200",
        "ctx_001704067215",
    )
    assert list(first["vision"].values()) == [
        iso_timestamp_at(0),
        [],
        "desk",
        None,
        "a.jpg",
    ]
    assert list(first["audio"].values()) == [
        iso_timestamp_at(14),
        "agenda",
        [],
        None,
        None,
    ]
    assert list(first["location"].values()) == [None] * 5
    assert list(second["vision"].values()) == [None, [], None, None, None]
    assert second["location"]["place_label"] == "office"

    created_at = datetime.fromisoformat(first["created_at"]).replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - created_at) < timedelta(minutes=5)


def test_fused_record_matching_no_single_message_is_flagged_as_mixed(spark):
    (conflict,) = find_conflicts(events(spark, MESSAGES)).collect()
    assert (conflict.topic, conflict.contents, conflict.mixed) == (
        "video_stream",
        2,
        True,
    )

    matching_message = message(
        9, "video", 0, objects=[], scene_description="desk", media_ref="a.jpg"
    )
    (conflict,) = find_conflicts(events(spark, [*MESSAGES, matching_message])).collect()
    assert (conflict.contents, conflict.mixed) == (3, False)


@pytest.fixture(params=[1, 3, 10**6])
def crowded_from(request, monkeypatch):
    """Set the skew threshold so that all, some or no buckets are treated as hot keys."""
    monkeypatch.setattr(joins, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(joins, "CROWDED_ROWS", request.param)


def test_conflicts_are_independent_of_skew_threshold(spark, awkward_dir, crowded_from):
    conflicts_df = jobs.fusion_conflicts(spark, awkward_dir)
    assert assert_matches_sql(conflicts_df, "fusion_conflicts", awkward_dir) > 0


def test_find_conflicts_handles_nulls_duplicate_ids_and_signed_zeros(
    spark, crowded_from
):
    messages = [
        message(1, "audio", 0, None, transcript="a"),
        message(2, "audio", 0, None, transcript="b"),
        message(3, "audio", 0, "lists"),
        message(4, "audio", 0, "lists", keywords=[]),
        message(5, "audio", 0, "lists", keywords=[None]),
        message(None, "audio", 0, "null id", transcript="a"),
        message(6, "audio", 0, "null id", transcript="b", confidence=1),
        message(7, "audio", 0, "null id", transcript="a"),
        message(8, "audio", 0, "same id", transcript="b", confidence=1),
        message(8, "audio", 0, "same id", transcript="a"),
        message(9, "audio", 0, "zeros", confidence=0.0),
        message(10, "audio", 0, "zeros", confidence=-0.0),
    ]
    conflicts_df = find_conflicts(events(spark, messages * 2)).drop(
        "topic", "bucket_start"
    )
    assert conflicts_df.orderBy("user_id").collect() == [
        (None, 4, 2, True),
        ("lists", 6, 3, False),
        ("null id", 6, 2, False),
        ("same id", 4, 2, True),
    ]


def test_fusion_is_independent_of_order_partitioning_and_duplicates(
    spark, awkward_tables, awkward_dir
):
    messages = awkward_tables["topic_messages"]
    with_duplicates = messages + [
        {**row, "message_id": row["message_id"] + 10**6} for row in messages[::3]
    ]
    random.Random(0).shuffle(with_duplicates)
    contexts_df = build_contexts(events(spark, with_duplicates).repartition(13))
    assert_matches_sql(contexts_df, "fuse_contexts", awkward_dir)


def test_new_modality_requires_only_a_definition(spark):
    pulse = Modality(
        "pulse", "pulse_stream", "watch", {"timestamp": "STRING", "rate": "INT"}
    )
    modalities = [*MODALITIES, pulse]
    messages_df = make_input_df(
        spark, "topic_messages", [*MESSAGES, message(6, "pulse", 40, rate=61)]
    )
    (context,) = build_contexts(
        decode_events(messages_df, modalities), 60, modalities
    ).collect()
    assert (context.pulse.rate, context.location.place_label) == (61, "office")


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def run_backfill(run_name, messages):
        data_dir = write_tables(tmp_path / run_name, topic_messages=messages)
        stored_df = jobs.backfill_contexts(spark, data_dir, str(tmp_path / "out"))
        return {row.context_id for row in stored_df.collect()}

    first_batch = [*MESSAGES, message(6, "audio", SECONDS_PER_DAY)]
    assert run_backfill("first", first_batch) == {
        context_id(0),
        context_id(15),
        context_id(SECONDS_PER_DAY),
    }
    second_batch = [message(7, "audio", SECONDS_PER_DAY + 30)]
    assert run_backfill("second", second_batch) == {
        context_id(0),
        context_id(15),
        context_id(SECONDS_PER_DAY + 30),
    }

    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantined_df.select("message_id", "reason").collect() == [
        (5, "bad_timestamp")
    ]


def test_compaction_quarantines_updates_with_invalid_context_id(spark, tmp_path):
    updates = [
        update(0),
        {**update(15), "context_id": None},
        {**update(30), "context_id": "ctx_1"},
    ]
    data_dir = write_tables(tmp_path / "in", context_updates=updates)
    assert jobs.compact_context_updates(spark, data_dir, str(tmp_path)).count() == 1
    assert (tmp_path / "contexts" / "context_date=2024-01-01").is_dir()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_merge_is_idempotent(spark, tmp_path):
    updates = [
        update(0, audio={"transcript": ""}),
        update(30),
        update(-SECONDS_PER_DAY),
    ]
    data_dir = write_tables(
        tmp_path / "in", context_updates=updates, topic_messages=MESSAGES
    )

    def run_merge():
        return collect_records(
            jobs.merge_contexts(spark, data_dir, str(tmp_path)).orderBy("context_id")
        )

    first_result = run_merge()
    assert [row["outcome"] for row in first_result] == [
        "unchanged",
        "updated",
        "inserted",
        "unchanged",
    ]
    assert [
        row["created_at"] > iso_timestamp_at(SECONDS_PER_DAY) for row in first_result
    ] == [False, True, True, False]
    assert first_result[1]["audio"]["transcript"] == ""

    unaffected_partition = tmp_path / "contexts" / "context_date=2023-12-31"
    original_files = set(unaffected_partition.iterdir())
    assert run_merge() == [{**row, "outcome": "unchanged"} for row in first_result]
    assert set(unaffected_partition.iterdir()) == original_files


@pytest.mark.parametrize(
    ("days", "shuffles"),
    [
        (1, 0),
        (context_table.FEW_DATES_THRESHOLD, 0),
        (context_table.FEW_DATES_THRESHOLD + 1, 2),
    ],
)
def test_merge_rebalances_only_above_date_count_threshold(
    spark, tmp_path, monkeypatch, capsys, configure, days, shuffles
):
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    updates = [
        update(day * SECONDS_PER_DAY, user)
        for user in ("ann", "bob")
        for day in range(days)
    ]
    messages = [
        message(day, "audio", day * SECONDS_PER_DAY + 15) for day in range(days)
    ]
    data_dir = write_tables(
        tmp_path / "in", context_updates=updates, topic_messages=messages
    )

    assert jobs.merge_contexts(spark, data_dir, str(tmp_path)).count() == 3 * days
    assert capsys.readouterr().out.count("REBALANCE_PARTITIONS") == shuffles
    assert len(list(tmp_path.glob("contexts/context_date=*/*.gz.parquet"))) == days
    assert spark.conf.getAll == original_conf


def test_merge_joins_only_new_contexts_in_existing_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    original_fill_from = jobs.contexts.fill_from
    joined_ids = []

    def spy_fill_from(stored_df, new_df):
        filled_df = original_fill_from(stored_df, new_df)
        filled_df.explain()
        if "FullOuter" in capsys.readouterr().out:
            joined_ids.extend(row.context_id for row in new_df.collect())
        return filled_df

    monkeypatch.setattr(jobs.contexts, "fill_from", spy_fill_from)
    messages = [
        *MESSAGES,
        message(6, "audio", SECONDS_PER_DAY),
        message(7, "audio", -SECONDS_PER_DAY),
    ]
    data_dir = write_tables(
        tmp_path / "in", context_updates=[update(0)], topic_messages=messages
    )
    merged_df = jobs.merge_contexts(spark, data_dir, str(tmp_path))
    assert assert_matches_sql(merged_df, "merge_contexts", data_dir) == 4
    assert sorted(joined_ids) == [context_id(0), context_id(15)]


def test_merge_handles_null_users_null_structs_and_duplicate_ids(spark, tmp_path):
    empty_update = {**update(15), "vision": None, "audio": None, "location": None}
    updates = [
        update(0, None),
        empty_update,
        {**empty_update, "user_id": "bob"},
        {**update(30), "context_id": None},
    ]
    messages = [
        message(1, "audio", 0, None, transcript="nobody"),
        message(2, "audio", 15, transcript=""),
        message(3, "audio", SECONDS_PER_DAY, None, transcript="later"),
        {**message(4, "audio", SECONDS_PER_DAY), "payload": None},
    ]
    data_dir = write_tables(
        tmp_path / "in", context_updates=updates * 2, topic_messages=messages * 2
    )
    merged_df = jobs.merge_contexts(spark, data_dir, str(tmp_path)).selectExpr(
        "context_id", "user_id", "outcome", "audio.transcript", "vision IS NULL"
    )
    assert merged_df.orderBy("context_id", "user_id", "outcome").collect() == [
        (context_id(0), None, "inserted", "nobody", False),
        (context_id(0), None, "unchanged", None, False),
        (context_id(15), "ann", "updated", "", False),
        (context_id(15), "bob", "unchanged", None, True),
        (context_id(SECONDS_PER_DAY), None, "inserted", "later", False),
    ]


def test_merge_recovers_from_partial_partition_overwrite_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace_partitions = context_table.replace_partitions

    def fail_after_partial_write(df, path, column):
        if "merge_id" not in df.columns:
            return original_replace_partitions(df, path, column)
        original_replace_partitions(df.filter("user_id = 'ann'"), path, column)
        raise OSError("The storage went away.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(context_table, "replace_partitions", fail_after_partial_write)
        jobs.merge_contexts(spark, awkward_dir, str(tmp_path))

    actual = collect_records(
        jobs.merge_contexts(spark, awkward_dir, str(tmp_path)).drop("created_at")
    )
    expected = run_reference_sql("merge_contexts", awkward_dir)
    assert_same_rows(actual, [{**row, "outcome": "unchanged"} for row in expected])
