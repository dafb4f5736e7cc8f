"""Individual stages of the larger jobs, for inspecting intermediate results on real data.

Use them to trace an unexpected context or decision back to the input that caused it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.functions import numbers, text, time
from senseweave.functions.json import to_json_text
from senseweave.inference.tasks import TRANSCRIBE
from senseweave.operators import (
    decisions,
    events,
    fusion,
    media,
    messages,
    replies,
    situations,
    summaries,
)
from senseweave.plans.decisions import decide_situations
from senseweave.plans.defaults import decision_model, media_model
from senseweave.plans.producers import publish_everything
from senseweave.schemas import AUDIO, MODALITIES, TOPICS, VISION
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_messages, read_table, table_path
from senseweave.sources.topics import FileTopics, StartingOffsets
from senseweave.streaming import contexts
from senseweave.streaming.replay import replay_by_arrival
from senseweave.streaming.runner import ZERO_TRIGGER_INTERVAL, StreamJob, await_all


def topic_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: StartingOffsets = "earliest",
) -> DataFrame:
    """Subscribe to the three sensor topics, and archive their raw messages."""
    job = StreamJob(output_folder(spark, output_dir, "topic_source"))
    log = FileTopics(spark, table_path(data_dir, "topic_messages")).stream(
        start, job.folder
    )
    await_all(job.append_to_table("archive", log.filter(F.col("topic").isin(*TOPICS))))
    return spark.read.schema(log.schema).parquet(job.path("archive"))


def topic_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all images, clips and GPS fixes, and return the JSON messages on the topics."""
    topics, _ = publish_everything(
        spark, data_dir, output_folder(spark, output_dir, "topic_sink")
    )
    return topics.published().drop("arrived_at")


def quarantine_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all images, clips and GPS fixes, and return quarantined inputs with their errors."""
    folder = output_folder(spark, output_dir, "quarantine_failures")
    _, producers = publish_everything(spark, data_dir, folder)
    return producers.rejected().drop("detail")


def context_update_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log in daily batches, and return every emitted version of each context."""
    return _replay_context_updates(
        spark, data_dir, output_dir, watermark=None
    ).updates()


def watermark_late_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log in daily batches with a watermark, so contexts exclude late events."""
    return _replay_context_updates(
        spark, data_dir, output_dir, contexts.DEFAULT_WATERMARK
    ).latest()


def decision_json_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid decisions, and return the JSON lines as a consumer reads them."""
    folder = output_folder(spark, output_dir, "decision_json_sink")
    decide_situations(spark, data_dir, folder)
    return spark.read.text(f"{folder}/decisions").selectExpr(
        "bigint(get_json_object(value, '$.situation_id')) AS situation_id",
        "value AS line",
    )


def media_data_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every file in the image folders as a data URL, including those a producer skips."""
    files = read_table(spark, data_dir, "media_files")
    return media.as_data_urls(files.filter(F.col("modality") == VISION.name))


def vision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event or error for each image, without publishing anything."""
    files = read_table(spark, data_dir, "media_files")
    return events.vision_attempts(files, media_model(spark, data_dir)).drop("detail")


def audio_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event or error for each clip, without publishing anything."""
    files = read_table(spark, data_dir, "media_files")
    model = media_model(spark, data_dir)
    return events.audio_attempts(files, model, model).drop("detail")


def location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event or error for each GPS fix, without publishing anything."""
    fixes = read_table(spark, data_dir, "gps_fixes").distinct()
    return events.location_attempts(fixes).drop("detail")


def align_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode events into the fusion input schema, with null structs for the other modalities."""
    return messages.decode_events(read_messages(spark, data_dir))


def union_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three decoded topics by column name into one flat table, keeping duplicates."""
    log = read_messages(spark, data_dir)
    topic_dfs = (
        messages.decode_topic(log, m).withColumn("topic", F.lit(m.topic))
        for m in MODALITIES
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), topic_dfs)


def fuse_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's first non-null values and event count, before defaults are applied."""
    fused = fusion.fuse_first_values(align_modalities(spark, data_dir))
    fields = (
        f"{m.name}.{name} AS {m.name}_{name}" for m in MODALITIES for name in m.fields
    )
    return fused.selectExpr(
        "user_id", "window.start AS bucket_start", "events", *fields
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw timestamp string and its parsed event time, if any."""
    timestamped = messages.with_event_time(read_messages(spark, data_dir))
    return timestamped.select("message_id", "time_text", "event_time")


def bucket_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each event's bucket in epoch seconds."""
    valid_messages = messages.filter_valid_messages(read_messages(spark, data_dir))
    bucket = time.bucket_start_second("event_time").alias("bucket_second")
    return valid_messages.select("message_id", "user_id", "event_time", bucket)


def context_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context ID assigned to each message."""
    context_id_col = time.context_id("bucket_second").alias("context_id")
    return bucket_floor(spark, data_dir).select("message_id", "user_id", context_id_col)


def next_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next interval boundary after each media file's capture, in epoch seconds."""
    boundary = time.next_boundary("modified_at").alias("tick_second")
    return read_table(spark, data_dir, "media_files").select(
        "file_id", "modified_at", boundary
    )


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted event timestamp for each media file."""
    timestamp = time.format_event_time("tick_second").alias("timestamp")
    return next_boundary(spark, data_dir).select("file_id", "tick_second", timestamp)


def default_empty_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's objects or keywords, before and after defaulting null to ``[]``."""
    modalities = [VISION.only("objects"), AUDIO.only("keywords")]
    raw_items = F.coalesce("vision.objects", "audio.keywords")
    return messages.decode_events(read_messages(spark, data_dir), modalities).select(
        "message_id",
        raw_items.alias("sent_items"),
        text.default_empty_array(raw_items).alias("items"),
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged transcript, before and after trimming whitespace."""
    calls = replies.get_task_calls(
        read_table(spark, data_dir, "media_replies"), TRANSCRIBE.name
    )
    return calls.select("reply_id", "body", text.strip_text("body").alias("transcript"))


def parse_model_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image or audio summary's keys, or an error if it isn't one strict JSON object."""
    keys = F.expr("if(reply IS NULL, NULL, sort_array(json_object_keys(body))) AS keys")
    error = replies.syntax_error().alias("error")
    return _read_parsed_summaries(spark, data_dir).select("reply_id", keys, error)


def clean_string_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects or keywords of each parsed summary, before and after cleaning."""
    parsed = _read_parsed_summaries(spark, data_dir).filter("reply IS NOT NULL")
    return summaries.with_raw_summary(parsed, F.col("task")).select(
        "reply_id",
        F.col("raw.items").alias("stated_items"),
        text.clean_string_list("raw.items").alias("items"),
    )


def clamp_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence of each parsed summary, before and after clamping to [0, 1]."""
    parsed = _read_parsed_summaries(spark, data_dir).filter("reply IS NOT NULL")
    reported = parsed.select(
        "reply_id", summaries.reported_confidence().alias("stated_confidence")
    )
    return reported.withColumn(
        "confidence", numbers.clamp_confidence("stated_confidence")
    )


def flatten_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, user and time of each delivered situation, keeping duplicates."""
    return situations.extract_features(read_table(spark, data_dir, "situations"))


def decision_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision model's JSON request payload for each situation, without writing it."""
    flattened = situations.flatten(read_table(spark, data_dir, "situations"))
    request = to_json_text(situations.decision_request()).alias("request")
    return flattened.select(*situations.SITUATION_KEY, request)


def decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each situation's decision and the raw model reply, without writing anything."""
    flattened = situations.flatten(read_table(spark, data_dir, "situations"))
    decisions_df = decisions.decide(flattened, decision_model(spark, data_dir))
    return decisions_df.select(
        *situations.SITUATION_KEY, *replies.DECISION_FIELDS, "error", "body"
    )


def check_decision_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first missing or wrongly typed field in each parsed decision reply."""
    error = replies.schema_error(replies.DECISION_FIELDS).alias("error")
    return _decisions(spark, data_dir).select("reply_id", error)


def check_decision_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first invalid value in each decision reply that passes schema validation."""
    has_valid_schema = F.isnull(replies.schema_error(replies.DECISION_FIELDS))
    schema_valid_df = _decisions(spark, data_dir).filter(has_valid_schema)
    return schema_valid_df.select(
        "reply_id", replies.decision_value_error().alias("error")
    )


def _read_parsed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    logged_replies = read_table(spark, data_dir, "media_replies")
    return summaries.parse_summaries(
        replies.get_task_calls(logged_replies, *summaries.SUMMARY_TASKS)
    )


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = (
        read_table(spark, data_dir, "decision_replies")
        .select("reply_id", "body")
        .distinct()
    )
    return replies.parse_replies(calls, replies.DECISION_FIELDS).filter(
        "reply IS NOT NULL"
    )


def _replay_context_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    watermark: contexts.Watermark | None,
) -> contexts.ContextLog:
    job = StreamJob(
        output_folder(spark, output_dir, "context_updates"), ZERO_TRIGGER_INTERVAL
    )
    replay_by_arrival(
        read_messages(spark, data_dir),
        time.DAY,
        job.path("replay"),
        lambda log: contexts.start_context_updates(log, job, watermark=watermark),
    )
    return contexts.ContextLog(spark, job)
