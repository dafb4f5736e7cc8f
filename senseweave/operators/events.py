"""Conversion of images, clips and location fixes into events aligned to shared time buckets.

Each function returns one attempt per input: its id and user, the event's fields, and an ``error``
that is null for the events to publish. All feeds are timestamped with the next bucket boundary
instead of the capture time, so their events can be merged into the same context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.time import format_event_time, next_boundary
from senseweave.inference.models import Model
from senseweave.operators import media
from senseweave.schemas import AUDIO, LOCATION, VISION, Modality


def vision_attempts(files: DataFrame, model: Model) -> DataFrame:
    """Return one vision event or error per accepted image."""
    return media.describe_images(files, model).select(
        "file_id",
        "user_id",
        *_envelope_columns(VISION, "modified_at"),
        F.col("items").alias("objects"),
        F.col("summary").alias("scene_description"),
        "confidence",
        F.col("file_path").alias("media_ref"),
        "error",
        F.expr(media.ERROR_DETAIL_SQL),
    )


def audio_attempts(
    files: DataFrame, speech_model: Model, text_model: Model
) -> DataFrame:
    """Return one audio event per accepted clip.

    ``transcript`` holds a summary; the verbatim speech is not retained.
    """
    return media.summarize_clips(files, speech_model, text_model).select(
        "file_id",
        "user_id",
        *_envelope_columns(AUDIO, "modified_at"),
        F.col("summary").alias("transcript"),
        F.col("items").alias("keywords"),
        "confidence",
        F.col("file_path").alias("audio_ref"),
        "error",
        F.expr(media.ERROR_DETAIL_SQL),
    )


def location_attempts(fixes: DataFrame) -> DataFrame:
    """Return one location event per row of ``fixes``. Only a null ``captured_at`` is an error."""
    return fixes.select(
        "fix_id",
        "user_id",
        *_envelope_columns(LOCATION, "captured_at"),
        "latitude",
        "longitude",
        "place_label",
        "zone_type",
        F.when(F.isnull("captured_at"), "no_time").alias("error"),
        F.expr("string(NULL) AS detail"),
    )


def _envelope_columns(
    modality: Modality, capture_time_column: str
) -> tuple[Column, Column]:
    event_time = format_event_time(next_boundary(capture_time_column))
    return F.lit(modality.source).alias("source"), event_time.alias("timestamp")
