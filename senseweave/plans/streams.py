"""Streaming jobs. Each processes all available data; reuse the same ``output_dir`` to resume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.functions.time import HOUR
from senseweave.inference.models import Model
from senseweave.operators.contexts import SECTION_NAMES
from senseweave.operators.fusion import get_latest_events
from senseweave.operators.messages import decode_events
from senseweave.plans.defaults import decision_model, window_model
from senseweave.schemas import AUDIO, BUCKET_SECONDS, DEFAULT_USER_ID
from senseweave.sources.sinks import BatchLog, RevisionTable
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import (
    read_calendar,
    read_messages,
    read_table,
    stream_messages,
    stream_table,
    table_path,
)
from senseweave.sources.topics import FileTopics, StartingOffsets
from senseweave.streaming import contexts, events
from senseweave.streaming.decisions import Notifier
from senseweave.streaming.devices import FeedOutages, WearSessions
from senseweave.streaming.questions import QuestionSceneJoiner
from senseweave.streaming.replay import replay_by_arrival
from senseweave.streaming.runner import ZERO_TRIGGER_INTERVAL, StreamJob, await_all
from senseweave.streaming.watermark import DEFAULT_WATERMARK, Watermark
from senseweave.streaming.zones import ZoneChangeSink

USER_SETTING = "spark.senseweave.userId"


def stream_contexts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: StartingOffsets = "earliest",
    bucket_seconds: int = BUCKET_SECONDS,
    user_id: str | None = None,
) -> DataFrame:
    """Fuse the live topics into one context per user and bucket, updated as events arrive."""
    job = _job(spark, output_dir, "stream_contexts")
    messages = FileTopics(spark, table_path(data_dir, "topic_messages")).stream(
        start, job.folder
    )
    context_query = contexts.start_context_updates(
        messages, job, bucket_seconds, user_id
    )
    await_all(context_query, contexts.start_quarantine(messages, job))
    return contexts.ContextLog(spark, job).latest()


def stream_contexts_unkeyed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuse feeds without user keys, using ``spark.senseweave.userId`` as each context's user ID."""
    user_id = spark.conf.get(USER_SETTING, DEFAULT_USER_ID)
    return stream_contexts(spark, data_dir, output_dir, user_id=user_id)


def resume_contexts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: str = "2025-03-11T00:00:00Z",
    delayed_topic: str = AUDIO.topic,
) -> DataFrame:
    """Simulate an outage: stop the context query, build up a backlog, and restart the query.

    The first run processes messages that arrived before ``stop_at``, excluding ``delayed_topic``.
    Each context records the ``first_run`` and ``last_run`` that emitted it.
    """
    job = _job(spark, output_dir, "resume_contexts")
    topics = FileTopics(spark, job.path("topics"))
    sink = contexts.ContextLog(spark, job)
    log = read_messages(spark, data_dir)
    in_first_run = (F.col("arrived_at") < F.to_timestamp(F.lit(stop_at))) & (
        log.topic != delayed_topic
    )

    def publish_and_process(batch_id: int, batch_df: DataFrame) -> None:
        topics.publish(batch_df, "arrivals", batch_id)
        messages = topics.stream("earliest", job.folder)
        context_query = contexts.start_context_updates(messages, job)
        await_all(context_query, contexts.start_quarantine(messages, job))

    if sink.next_update_id():
        raise FileExistsError(
            f"A rehearsal needs a new folder, but {job.folder} has contexts."
        )
    publish_and_process(0, log.filter(in_first_run))
    restart_update_id = sink.next_update_id()
    publish_and_process(1, log.filter(~in_first_run))
    run_number = F.when(F.col("update_id") < restart_update_id, 1).otherwise(2)
    updates_by_context = sink.updates().groupBy("context_id", "user_id")
    return updates_by_context.agg(
        F.max_by(F.struct("created_at", *SECTION_NAMES), "update_id").alias("latest"),
        F.min(run_number).alias("first_run"),
        F.max(run_number).alias("last_run"),
    ).select("context_id", "user_id", "latest.*", "first_run", "last_run")


def stream_final_contexts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_seconds: int = 12 * HOUR,
) -> DataFrame:
    """Emit each context once, when the watermark closes its bucket, so that state stays bounded.

    The log is replayed in batches of ``batch_seconds`` of arrival time. The number of events
    dropped as late is written to the ``dropped_events`` table.
    """
    job = StreamJob(
        output_folder(spark, output_dir, "stream_final_contexts"), ZERO_TRIGGER_INTERVAL
    )
    log = read_messages(spark, data_dir)
    query = replay_by_arrival(
        log,
        batch_seconds,
        job.path("replay"),
        lambda m: contexts.start_final_contexts(m, job),
    )
    contexts.report_dropped_events(log, job, query)
    return contexts.read_final_contexts(spark, job).drop("events")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate messages caused by producer retries."""
    deduplicated = events.deduplicate_messages(stream_messages(spark, data_dir))
    return _append(
        _job(spark, output_dir, "stream_drop_resends"), "events", deduplicated
    )


def stream_hazard_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a safety alert as soon as an event matches a hazard rule, without waiting for fusion."""
    rules = read_table(spark, data_dir, "hazard_rules")
    alerts = events.detect_hazard_alerts(stream_messages(spark, data_dir), rules)
    return _append(_job(spark, output_dir, "stream_hazard_alerts"), "alerts", alerts)


def stream_cue_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a rolling ten-minute count of each user's cues."""
    trends = events.CueTrends(spark, _job(spark, output_dir, "stream_cue_trends"))
    terms = read_table(spark, data_dir, "cue_terms")
    await_all(trends.start(stream_messages(spark, data_dir), terms))
    return trends.table.read()


def stream_latest_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest vision, audio and location events into a serving table."""
    latest = get_latest_events(decode_events(stream_messages(spark, data_dir)))
    job = _job(spark, output_dir, "stream_latest_state")
    users = RevisionTable(spark, job.path("users"), latest.schema.toDDL(), ["user_id"])
    await_all(job.each_batch("users", latest, users.upsert, mode="update"))
    return users.read()


def stream_wear_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the sessions in which each device is being worn."""
    sessions = WearSessions(spark, _job(spark, output_dir, "stream_wear_sessions"))
    await_all(sessions.start(stream_messages(spark, data_dir)))
    return sessions.read()


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect when one of a device's feeds stops sending while the others remain active."""
    outages = FeedOutages(spark, _job(spark, output_dir, "stream_feed_outages"))
    await_all(outages.start(stream_messages(spark, data_dir)))
    return outages.read()


def stream_zone_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an event whenever a user moves into another zone, such as when leaving home."""
    sink = ZoneChangeSink(spark, _job(spark, output_dir, "stream_zone_changes"))
    await_all(sink.start(stream_messages(spark, data_dir, split_backlog=False)))
    return sink.changes.read()


def stream_question_scenes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the audio and video streams, pairing each question with recent scene data."""
    joiner = QuestionSceneJoiner(
        spark, _job(spark, output_dir, "stream_question_scenes")
    )
    audio = stream_messages(spark, data_dir)
    video = stream_messages(spark, data_dir)
    await_all(joiner.start(audio, video, read_table(spark, data_dir, "cue_terms")))
    return joiner.table.read()


def stream_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run the decision model on incoming situations; write each notification to the outbox once."""
    job = _job(spark, output_dir, "stream_decisions")
    notifier = Notifier(spark, job, model or decision_model(spark, data_dir))
    await_all(notifier.follow_situations(stream_table(spark, data_dir, "situations")))
    return notifier.outbox.read()


def contexts_to_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    watermark: Watermark = DEFAULT_WATERMARK,
) -> DataFrame:
    """Run the end-to-end pipeline from topics through contexts and situations to notifications.

    A situation is evaluated once the ``watermark`` closes it. By default the watermark follows the
    slowest topic; pass ``Watermark(per_topic=False)`` if a feed may be idle. Situations that are
    still open at the end of the run are written to the ``open_situations`` table.
    """
    job = _job(spark, output_dir, "contexts_to_decisions")
    notifier = Notifier(spark, job, model or window_model(spark, data_dir))
    messages = stream_messages(spark, data_dir, split_backlog=False)
    query = notifier.follow_topics(
        messages, partial(read_calendar, spark, data_dir), watermark
    )
    await_all(query)
    notifier.report_open_situations(read_messages(spark, data_dir), query)
    return notifier.outbox.read()


def _job(spark: SparkSession, output_dir: str | None, name: str) -> StreamJob:
    return StreamJob(output_folder(spark, output_dir, name))


def _append(job: StreamJob, name: str, rows: DataFrame) -> DataFrame:
    log = BatchLog(rows.sparkSession, job.path(name), rows.schema.toDDL())
    await_all(job.each_batch(name, rows, log.append))
    return log.read()
