"""Jobs that clean and validate logged model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.inference.tasks import JUDGE_IMAGE
from senseweave.operators import replies, summaries
from senseweave.sources.tables import read_table


def clean_media_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw image descriptions and audio summaries, and flag invalid ones."""
    calls_df = replies.get_task_calls(
        read_table(spark, data_dir, "media_replies"), *summaries.SUMMARY_TASKS
    )
    return summaries.clean_summaries(calls_df, F.col("task")).select(
        "reply_id", "file_id", "task", *summaries.SUMMARY_FIELDS, "error"
    )


def enforce_summary_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce list size limits on valid summaries and fill empty ones with a placeholder."""
    valid_df = clean_media_replies(spark, data_dir).filter("error IS NULL")
    return summaries.enforce_summary_limits(
        valid_df.select("reply_id", "task", "summary", "items")
    )


def validate_decision_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw decision reply and report its first error."""
    calls_df = read_table(spark, data_dir, "decision_replies")
    deduplicated_df = calls_df.select("reply_id", "situation_id", "body").distinct()
    return replies.validate_decisions(deduplicated_df).select(
        "reply_id", "situation_id", *replies.DECISION_FIELDS, "error"
    )


def validate_alert_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw safety reply into an alert or no-danger record, or report its first error."""
    calls_df = replies.get_task_calls(
        read_table(spark, data_dir, "media_replies"), JUDGE_IMAGE.name
    )
    return replies.validate_alerts(calls_df).select(
        "reply_id", "file_id", *replies.ALERT_FIELDS, "error"
    )
