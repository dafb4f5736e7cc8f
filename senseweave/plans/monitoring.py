"""Jobs that monitor event feeds and model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from senseweave.operators import monitoring
from senseweave.operators.messages import filter_valid_messages
from senseweave.plans.defaults import recorded_decision_model, recorded_media_model
from senseweave.sources.sinks import replace_partitions
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_messages, read_table


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that a 30-second watermark could drop, and how far behind it each one is."""
    return monitoring.late_events(_events(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from capture to arrival, to help choose a watermark."""
    return monitoring.estimate_arrival_lag(_events(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active users and contexts from stored daily sketches, with totals.

    A rerun overwrites the day partitions it covers; totals also include previously stored days.
    """
    folder = output_folder(spark, output_dir, "approx_active_users")
    sketches_df = monitoring.build_activity_sketches(_events(spark, data_dir))
    rebalanced_df = sketches_df.hint("rebalance", "event_day")
    stored_df = replace_partitions(rebalanced_df, f"{folder}/sketches", "event_day")
    return monitoring.estimate_activity_totals(stored_df)


def pending_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model calls to retry after an outage: all inputs without a valid reply."""
    return monitoring.find_pending_calls(
        read_table(spark, data_dir, "media_files"),
        read_table(spark, data_dir, "situations"),
        _read_model_calls(spark, data_dir),
    )


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model task's daily volume, failures, invalid replies and latency."""
    return monitoring.compute_call_health(_read_model_calls(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_messages(read_messages(spark, data_dir))


def _read_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    media_calls_df = recorded_media_model(spark, data_dir).calls
    return media_calls_df.unionByName(recorded_decision_model(spark, data_dir).calls)
