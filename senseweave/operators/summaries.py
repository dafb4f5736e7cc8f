"""Parse, validate and clean model-generated image and audio summaries.

Both summary types contain a list, a sentence and a confidence score, but use different JSON keys.
The ``task`` argument identifies the summary type of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once, first_failed_check
from senseweave.functions.numbers import clamp_confidence, is_decimal_text
from senseweave.functions.text import clean_string_list, strip_text
from senseweave.inference.tasks import DESCRIBE, SUMMARIZE
from senseweave.operators.replies import (
    parse_replies,
    syntax_error,
    with_validation_result,
)
from senseweave.schemas import NO_AUDIO_CONTEXT, NO_VISUAL_CONTEXT

SUMMARY_TASKS = (DESCRIBE.name, SUMMARIZE.name)
SUMMARY_FIELDS = ("items", "summary", "confidence")
# JSON keys of both reply types and the type each is parsed as. Confidence may arrive as a string.
SUMMARY_KEYS = {
    "objects": "array",
    "scene_description": "string",
    "keywords": "array",
    "transcript": "string",
    "confidence": "string",
}

# The (min, max) list sizes allowed by the summary contract.
OBJECT_LIMITS = (1, 6)
KEYWORD_LIMITS = (2, 5)

_RAW_SUMMARY_SCHEMA = "objects ARRAY<STRING>, scene_description STRING, keywords ARRAY<STRING>, transcript STRING"


def parse_summaries(df: DataFrame) -> DataFrame:
    """Parse reply bodies containing image or audio summaries."""
    return parse_replies(df, SUMMARY_KEYS)


def with_raw_summary(df: DataFrame, task: Column) -> DataFrame:
    """Add a ``raw`` struct of uncleaned items and summary. Non-strings are serialized as JSON."""
    parsed_df = with_columns_evaluated_once(
        df, raw=F.from_json("body", _RAW_SUMMARY_SCHEMA)
    )
    image_summary = F.expr(
        "struct(raw.objects AS items, raw.scene_description AS summary)"
    )
    audio_summary = F.expr("struct(raw.keywords AS items, raw.transcript AS summary)")
    return parsed_df.withColumn("raw", _by_task(task, image_summary, audio_summary))


def reported_confidence() -> Column:
    """Return a parsed summary's confidence, or null if it isn't a JSON number or numeric string."""
    text = strip_text("reply.values.confidence")
    is_number = F.expr("reply.types.confidence = 'number'")
    return F.when(is_number | is_decimal_text(text), text.try_cast("double"))


def summary_error(task: Column, confidence: Column) -> Column:
    """Return a parsed summary's first validation error, or null if it is valid."""

    def get_json_type(image_key: str, audio_key: str) -> Column:
        return _by_task(
            task, F.col(f"reply.types.{image_key}"), F.col(f"reply.types.{audio_key}")
        )

    error_conditions = {
        "bad_list": get_json_type("objects", "keywords") != "array",
        "bad_summary": F.nvl(
            get_json_type("scene_description", "transcript"), F.lit("null")
        )
        == "null",
        "bad_confidence": F.isnull(confidence),
    }
    return F.coalesce(syntax_error(), first_failed_check(error_conditions))


def clean_summaries(df: DataFrame, task: Column) -> DataFrame:
    """Add the cleaned ``items``, ``summary`` and ``confidence`` of image or audio summaries."""
    cleaned = F.struct(
        clean_string_list("raw.items").alias("items"),
        strip_text("raw.summary").alias("summary"),
        clamp_confidence("stated").alias("confidence"),
    )
    parsed_df = with_columns_evaluated_once(
        with_raw_summary(parse_summaries(df), task), stated=reported_confidence()
    )
    field_exprs = {name: f"raw.{name}" for name in SUMMARY_FIELDS}
    error = summary_error(task, F.col("stated"))
    return with_validation_result(
        parsed_df.withColumn("raw", cleaned), error, field_exprs
    ).drop("raw", "stated")


def enforce_summary_limits(summaries_df: DataFrame) -> DataFrame:
    """Truncate oversized lists, flag undersized ones and fill empty summaries with a placeholder.

    A clip with a placeholder summary has its keywords cleared; an image keeps its objects.
    """
    task = F.col("task")
    placeholder = _by_task(task, NO_VISUAL_CONTEXT, NO_AUDIO_CONTEXT)
    min_items, max_items = (
        _by_task(task, *limits) for limits in zip(OBJECT_LIMITS, KEYWORD_LIMITS)
    )
    summary = F.coalesce(F.nullif("summary", F.lit("")), placeholder)
    has_content = summary != placeholder
    items = F.slice(
        "items",
        1,
        F.when(has_content | (task == DESCRIBE.name), max_items).otherwise(0),
    )
    return summaries_df.withColumns(
        {
            "summary": summary,
            "items": items,
            "shortened": F.size(items) < F.size("items"),
            "too_few": has_content & (F.size(items) < min_items),
        }
    )


def _by_task(
    task: Column, image_value: Column | str | int, audio_value: Column | str | int
) -> Column:
    return F.when(task == DESCRIBE.name, image_value).otherwise(audio_value)
