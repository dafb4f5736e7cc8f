"""Decision stage jobs that aggregate contexts into situations and generate decisions for them.

The cooldown and report jobs never call the session's live model. They replay the logged replies, or
the output of :func:`decide_situations` if given ``stored_decision_model`` as their model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.functions.json import to_json_text
from senseweave.inference.models import Model
from senseweave.operators import activities, decisions, situations
from senseweave.operators.contexts import current_contexts
from senseweave.operators.replies import DECISION_FIELDS
from senseweave.plans.defaults import decision_model, recorded_decision_model
from senseweave.session import run_concurrently
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import checkpoint, output_folder
from senseweave.sources.tables import read_table

_DECISION_COLUMNS = ("situation_id", "user_id", *DECISION_FIELDS)


def contexts_to_situations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate contexts and calendar entries into five-minute situations.

    The nested table is written so that ``output_dir`` can be the decision jobs' ``data_dir``.
    """
    folder = output_folder(spark, output_dir, "contexts_to_situations")
    updates_df = read_table(spark, data_dir, "context_updates")
    contexts_df = current_contexts(updates_df, *situations.CONTEXT_FIELDS)
    windows_df = checkpoint(
        situations.aggregate_context_windows(contexts_df, F.timestamp_seconds("second"))
    )
    nested_df = situations.build_situations(
        windows_df, read_table(spark, data_dir, "calendar_entries")
    )
    feature_exprs = (
        f"{situations.FEATURES[name]} AS {name}" for name in situations.DERIVED_FEATURES
    )
    written_df = write_table(nested_df, f"{folder}/situations.parquet")
    return written_df.selectExpr(
        "user_id", "timestamp_start", "timestamp_end", *feature_exprs
    )


def flatten_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each situation into the decision model's 14 input features."""
    return _read_flat_situations(spark, data_dir).select(
        "situation_id", *situations.FEATURES
    )


def decision_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per situation, with its id and request, for bulk submission."""
    folder = output_folder(spark, output_dir, "decision_requests")
    requests_df = _read_flat_situations(spark, data_dir).select(
        "situation_id",
        situations.decision_request().alias("request"),
        situations.known_features().alias("known_features"),
    )
    written_df = write_table(requests_df, f"{folder}/requests", "json")
    return written_df.withColumn("request", to_json_text("request"))


def decide_situations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Decide whether to act on each situation. Write valid results as JSON; quarantine the rest."""
    folder = output_folder(spark, output_dir, "decide_situations")
    decisions_df = checkpoint(
        _compute_decisions(spark, data_dir, model).select(
            *_DECISION_COLUMNS, "error", "body", "failure"
        )
    )
    valid_df = decisions_df.filter("error IS NULL").select(*_DECISION_COLUMNS)
    failed_df = decisions_df.filter("error IS NOT NULL").drop(*DECISION_FIELDS)
    written_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{folder}/decisions", "json"),
        lambda: write_table(failed_df, f"{folder}/quarantine"),
    )
    return written_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        *_DECISION_COLUMNS, "error"
    )


def decide_with_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Use a model to generate a notification decision and message for each situation."""
    return _compute_decisions(spark, data_dir, model).select(
        *_DECISION_COLUMNS, "error"
    )


def notification_cooldown(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Suppress repeated notifications for ten minutes, unless they are urgent."""
    return decisions.apply_cooldown(_replay_decisions(spark, data_dir, model))


def decision_report(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Report the assistant's daily action frequency, user counts and confidence, with totals."""
    return decisions.build_daily_report(_replay_decisions(spark, data_dir, model))


def decision_consistency(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Find decisions that are internally inconsistent or that differ for identical features."""
    return decisions.find_inconsistencies(_replay_decisions(spark, data_dir, model))


def smooth_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth noisy activity labels, trading off confidence against the number of transitions."""
    return activities.smooth(read_table(spark, data_dir, "situations"))


def _read_flat_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    return situations.flatten(read_table(spark, data_dir, "situations"))


def _compute_decisions(
    spark: SparkSession, data_dir: str, model: Model | None
) -> DataFrame:
    return decisions.decide(
        _read_flat_situations(spark, data_dir), model or decision_model(spark, data_dir)
    )


def _replay_decisions(
    spark: SparkSession, data_dir: str, model: Model | None
) -> DataFrame:
    return _compute_decisions(
        spark, data_dir, model or recorded_decision_model(spark, data_dir)
    )
