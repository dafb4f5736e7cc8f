"""Jobs that list media files and run inference on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from senseweave.functions.text import strip_text
from senseweave.inference.checksum import CHECKSUM_MODEL
from senseweave.inference.models import Model
from senseweave.inference.reuse import infer_with_cache
from senseweave.inference.tasks import TRANSCRIBE
from senseweave.operators import media
from senseweave.plans.defaults import media_model, recorded_media_model
from senseweave.schemas import VISION
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_table


def media_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which files the producers accept, and their processing order."""
    return media.catalog(read_table(spark, data_dir, "media_files"))


def image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image as a base64 data URL for a vision model."""
    files_df = read_table(spark, data_dir, "media_files")
    return media.as_data_urls(media.accepted_files(files_df, VISION))


def describe_images(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return the detected objects, scene description and confidence score for each image."""
    files_df = read_table(spark, data_dir, "media_files")
    return media.describe_images(
        files_df, model or media_model(spark, data_dir)
    ).selectExpr(
        "file_id",
        "user_id",
        "file_path AS media_ref",
        "items AS objects",
        "summary AS scene_description",
        "confidence",
        "error",
    )


def transcribe_audio(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Transcribe each audio clip."""
    files_df = read_table(spark, data_dir, "media_files")
    transcripts_df = media.transcribe_clips(
        files_df, model or media_model(spark, data_dir)
    )
    return transcripts_df.withColumn("transcript", strip_text("transcript")).selectExpr(
        "file_id", "user_id", "file_path AS audio_ref", "transcript", "error"
    )


def summarize_transcripts(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return a one-sentence summary, keywords and a confidence score for each logged transcript."""
    replies_df = recorded_media_model(spark, data_dir).answers(TRANSCRIBE, "file_id")
    transcripts_df = replies_df.select(
        "file_id", strip_text("body").alias("transcript")
    )
    summaries_df = media.summarize_transcripts(
        transcripts_df, model or media_model(spark, data_dir)
    )
    return summaries_df.selectExpr(
        "file_id", "transcript", "summary", "items AS keywords", "confidence", "error"
    )


def reuse_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = CHECKSUM_MODEL,
) -> DataFrame:
    """Run inference on all media, caching results by content. The default model is a checksum."""
    folder = output_folder(spark, output_dir, "reuse_inference")
    files_df = media.accepted_files(read_table(spark, data_dir, "media_files"))
    return infer_with_cache(files_df, model, f"{folder}/results")
