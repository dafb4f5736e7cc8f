"""Jobs that train small local models, save them under ``model/``, and score with the saved copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from senseweave.learning import classifiers, examples, next_place, routines
from senseweave.operators import decisions, media, movement, situations
from senseweave.plans.defaults import recorded_decision_model, recorded_media_model
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_table


def learn_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict when the decision model acts, so other calls can be skipped."""
    features_df = situations.flatten(read_table(spark, data_dir, "situations"))
    examples_df = examples.build_decision_examples(
        decisions.decide(features_df, recorded_decision_model(spark, data_dir))
    )
    return classifiers.learn_probability(
        examples_df, _model_dir(spark, output_dir, "learn_decisions")
    )


def learn_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an activity classifier using only the video and audio summaries."""
    examples_df = examples.build_activity_examples(
        situations.flatten(read_table(spark, data_dir, "situations"))
    )
    return classifiers.learn_class(
        examples_df, _model_dir(spark, output_dir, "learn_activity")
    )


def learn_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a zone type classifier on objects and keywords, to locate contexts without GPS."""
    examples_df = examples.build_zone_examples(
        read_table(spark, data_dir, "context_updates")
    )
    return classifiers.learn_class(
        examples_df, _model_dir(spark, output_dir, "learn_zone")
    )


def learn_safety_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict safety alerts from transcripts, to prioritize risky clips."""
    model = recorded_media_model(spark, data_dir)
    verdicts_df = media.judge_clips(
        read_table(spark, data_dir, "media_files"), model, model
    )
    examples_df = examples.build_triage_examples(verdicts_df)
    return classifiers.learn_probability(
        examples_df, _model_dir(spark, output_dir, "learn_safety_triage")
    )


def predict_next_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a user's next destination on leaving a place, so reminders arrive in time."""
    visits_df = movement.detect_visits(read_table(spark, data_dir, "gps_fixes"))
    stays_df = movement.stays_with_next_place(visits_df)
    return next_place.fit_predict_next_place(
        stays_df, _model_dir(spark, output_dir, "predict_next_place")
    )


def cluster_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user-days into four routines by the share of time spent in each zone."""
    return routines.cluster_days(
        routines.compute_zone_shares(read_table(spark, data_dir, "gps_fixes"))
    )


def _model_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{output_folder(spark, output_dir, job)}/model"
