"""Media file cataloging, filtering and model inference.

Each inference step returns one row per accepted file, with an ``error`` instead of results on
failure. The raw ``body`` and the call's ``failure`` are retained for quarantine records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import first_failed_check
from senseweave.functions.media import (
    file_extension,
    image_data_url,
    image_mime_type,
    media_status,
)
from senseweave.functions.text import strip_text
from senseweave.inference import tasks
from senseweave.inference.models import Model
from senseweave.operators import replies, summaries
from senseweave.primitives.ordered import OrderedGroups, running_count
from senseweave.schemas import AUDIO, VISION, Modality

# Error detail for a failed file: the call failure if there is one, otherwise the invalid reply.
ERROR_DETAIL_SQL = "if(error IS NULL, NULL, coalesce(failure, body)) AS detail"


def catalog(files: DataFrame) -> DataFrame:
    """Classify files by name, and number each folder's accepted files in scan order."""
    metadata = files.select(
        "file_id",
        "user_id",
        "modality",
        "file_path",
        file_extension("file_path").alias("extension"),
        media_status("modality", "file_path").alias("status"),
        F.length("content").cast("bigint").alias("size_bytes"),
    )
    is_accepted = F.col("status") == "accepted"
    folders = OrderedGroups.of(
        metadata, ["user_id", "modality"], ["file_path", "file_id"]
    )
    numbered = folders.scan(scan_order=running_count(is_accepted)).result()
    return numbered.withColumn("scan_order", F.when(is_accepted, F.col("scan_order")))


def accepted_files(files: DataFrame, modality: Modality | None = None) -> DataFrame:
    """Return the files that the producers accept, optionally filtered by modality."""
    if modality:
        files = files.filter(F.col("modality") == modality.name)
    return files.filter(media_status("modality", "file_path") == "accepted")


def as_data_urls(images: DataFrame) -> DataFrame:
    """Encode each image with non-null content as a data URL."""
    return images.filter("content IS NOT NULL").select(
        "file_id",
        F.col("file_path").alias("media_ref"),
        image_mime_type("file_path").alias("mime_type"),
        image_data_url("file_path", "content").alias("data_url"),
    )


def describe_images(files: DataFrame, model: Model) -> DataFrame:
    """Infer each image's objects (``items``), scene description (``summary``) and confidence."""
    responses = _query_image_model(files, model, tasks.DESCRIBE)
    cleaned = summaries.clean_summaries(responses, F.lit(tasks.DESCRIBE.name))
    return replies.with_upstream_errors(
        cleaned, summaries.SUMMARY_FIELDS, **_file_error_conditions()
    )


def judge_images(files: DataFrame, model: Model) -> DataFrame:
    """Query the model for a child-safety verdict on each image."""
    validated = replies.validate_alerts(
        _query_image_model(files, model, tasks.JUDGE_IMAGE)
    )
    return replies.with_upstream_errors(
        validated, replies.ALERT_FIELDS, **_file_error_conditions()
    )


def transcribe_clips(files: DataFrame, model: Model) -> DataFrame:
    """Transcribe each clip, storing the unmodified model output in ``transcript``."""
    clips = _with_has_content(accepted_files(files, AUDIO))
    audio_content = F.expr("if(has_content, content, NULL)")
    return (
        model.ask(clips, tasks.TRANSCRIBE, "file_id", audio_content)
        .withColumn("transcript", F.expr("if(has_content, body, NULL)"))
        .withColumn("error", first_failed_check(_clip_error_conditions()))
        .drop("content", "body")
    )


def summarize_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """Infer each stripped transcript's keywords (``items``), ``summary`` and confidence."""
    responses = model.ask(
        transcripts, tasks.SUMMARIZE, "file_id", strip_text("transcript")
    )
    cleaned = summaries.clean_summaries(responses, F.lit(tasks.SUMMARIZE.name))
    return replies.with_upstream_errors(cleaned)


def summarize_clips(
    files: DataFrame, speech_model: Model, text_model: Model
) -> DataFrame:
    """Transcribe each clip, and summarize the transcript."""
    summarized = summarize_transcripts(
        _transcribe_clips(files, speech_model), text_model
    )
    return _merge_transcription_failure(summarized, summaries.SUMMARY_FIELDS)


def judge_clips(files: DataFrame, speech_model: Model, text_model: Model) -> DataFrame:
    """Transcribe each clip, and request a child-safety verdict based only on the transcript."""
    transcripts = _transcribe_clips(files, speech_model)
    responses = text_model.ask(
        transcripts, tasks.JUDGE_TRANSCRIPT, "file_id", F.col("transcript")
    )
    return _merge_transcription_failure(
        replies.validate_alerts(responses), replies.ALERT_FIELDS
    )


def judge_media(files: DataFrame, model: Model) -> DataFrame:
    """Return the safety verdicts for all images and clips."""
    clip_verdicts = judge_clips(files, model, model)
    return clip_verdicts.unionByName(
        judge_images(files, model), allowMissingColumns=True
    )


def _with_has_content(files: DataFrame) -> DataFrame:
    return files.withColumn("has_content", F.expr("coalesce(length(content), 0) > 0"))


def _query_image_model(files: DataFrame, model: Model, task: tasks.Task) -> DataFrame:
    images = _with_has_content(accepted_files(files, VISION))
    data_url = F.when(F.col("has_content"), image_data_url("file_path", "content"))
    return model.ask(images, task, "file_id", data_url).drop("content")


def _transcribe_clips(files: DataFrame, speech_model: Model) -> DataFrame:
    transcripts = transcribe_clips(files, speech_model)
    return transcripts.drop("error").withColumnRenamed("failure", "speech_failure")


def _merge_transcription_failure(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    with_errors = replies.with_upstream_errors(df, fields, **_clip_error_conditions())
    failure = F.coalesce("speech_failure", "failure")
    return with_errors.withColumn("failure", failure).drop("speech_failure")


def _file_error_conditions() -> dict[str, Column]:
    return {"no_content": F.expr("NOT has_content")}


def _clip_error_conditions() -> dict[str, Column]:
    return {**_file_error_conditions(), "no_transcript": F.isnull("transcript")}
