"""Default models for jobs called without an explicit model.

Jobs use the session's live model and fall back to its logged replies. If neither is available, the
job fails rather than fabricating replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.functions.time import parse_event_time
from senseweave.inference import tasks
from senseweave.inference.endpoint import SETTING_PREFIX, configured_model
from senseweave.inference.models import Model, RecordedModel
from senseweave.operators.contexts import context_subject
from senseweave.operators.replies import ALERT_FIELDS, DECISION_FIELDS, build_schema
from senseweave.operators.situations import derived_situation_id
from senseweave.sources.media import folder_file_id
from senseweave.sources.tables import has_table, read_table


def recorded_media_model(
    spark: SparkSession, data_dir: str, in_folders: bool = False
) -> RecordedModel:
    """Return a model that replays the logged replies for images and audio clips.

    With ``in_folders``, each file uses the replies of the ``media_files`` row with the lowest
    ``file_id`` for the same owner and file name.
    """
    calls_df = _read_replies(spark, data_dir, "media_replies")
    if in_folders:
        grouped_files = read_table(spark, data_dir, "media_files").groupBy(
            folder_file_id().alias("named")
        )
        calls_df = calls_df.join(
            grouped_files.agg(F.min("file_id").alias("file_id")), "file_id"
        )
        calls_df = calls_df.withColumn("file_id", F.col("named"))
    return RecordedModel.of_media(calls_df)


def recorded_decision_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    """Return a model that replays the logged decision replies."""
    return RecordedModel.of_decisions(
        _read_replies(spark, data_dir, "decision_replies")
    )


def stored_decision_model(spark: SparkSession, output_dir: str) -> RecordedModel:
    """Return a model replaying ``decide_situations`` output, to report on what users received."""
    schema = f"situation_id BIGINT, {build_schema(DECISION_FIELDS)}"
    decisions_df = spark.read.json(f"{output_dir}/decisions", schema)
    return RecordedModel.of_results(
        tasks.DECIDE, decisions_df, "situation_id", DECISION_FIELDS
    )


def stored_verdict_model(spark: SparkSession, *output_dirs: str) -> RecordedModel:
    """Return a model replaying the safety jobs' stored transcripts and verdicts, for reporting."""
    schema = (
        f"file_id BIGINT, transcript STRING, error STRING, {build_schema(ALERT_FIELDS)}"
    )
    verdicts_df = spark.read.schema(schema).parquet(
        *(f"{folder}/verdicts" for folder in output_dirs)
    )
    valid_df = verdicts_df.filter("error IS NULL")
    verdict_calls_df = RecordedModel.of_results(
        tasks.JUDGE_IMAGE, valid_df, "file_id", ALERT_FIELDS
    ).calls
    transcript_calls_df = verdict_calls_df.withColumns(
        {"task": F.lit(tasks.TRANSCRIBE.name), "body": F.col("transcript")}
    )
    return RecordedModel(verdict_calls_df.union(transcript_calls_df))


def media_model(spark: SparkSession, data_dir: str, in_folders: bool = False) -> Model:
    """Return the default model for images and audio clips."""
    return configured_model(spark) or recorded_media_model(spark, data_dir, in_folders)


def decision_model(spark: SparkSession, data_dir: str) -> Model:
    """Return the default decision model for the ``situations`` table."""
    return configured_model(spark, "text") or recorded_decision_model(spark, data_dir)


def window_model(spark: SparkSession, data_dir: str) -> Model:
    """Return the default decision model for situations derived from the topics."""
    subject = derived_situation_id(F.unix_seconds(parse_event_time("timestamp_start")))
    return configured_model(spark, "text") or RecordedModel.of_task(
        tasks.DECIDE, _read_replies(spark, data_dir, "window_replies"), subject
    )


def question_model(spark: SparkSession, data_dir: str) -> Model:
    """Return the default model for answering spoken questions."""
    return configured_model(spark, "text") or RecordedModel.of_task(
        tasks.ANSWER,
        _read_replies(spark, data_dir, "question_replies"),
        context_subject(),
    )


def minutes_model(spark: SparkSession, data_dir: str) -> Model:
    """Return the default model for meeting minutes.

    Each transcript segment is keyed by the context of its first line.
    """
    return configured_model(spark, "text") or RecordedModel.of_task(
        tasks.TAKE_MINUTES,
        _read_replies(spark, data_dir, "minutes_replies"),
        context_subject(),
    )


def _read_replies(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if not has_table(spark, data_dir, table):
        raise ValueError(
            f"There is no model: pass one, set {SETTING_PREFIX}.url or add {table}."
        )
    return read_table(spark, data_dir, table)
