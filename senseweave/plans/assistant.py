"""Jobs behind the assistant's features: cues, meetings, questions, recall and reminders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from senseweave.inference.models import Model
from senseweave.operators import calendar, cues, meetings, patterns, recall, reminders
from senseweave.plans.defaults import minutes_model, question_model
from senseweave.sources.tables import read_table

DEFAULT_SEARCHES = ("keys door", "budget deadline", "water bottle")


def tag_audio_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each user's audio contexts with cues such as question, interrupt or meeting."""
    return cues.find_audio_cues(*_read_contexts_and_terms(spark, data_dir))


def tag_visual_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each user's visual contexts with cues such as meeting, activity or environment."""
    return cues.find_visual_cues(*_read_contexts_and_terms(spark, data_dir))


def primary_cue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked audio cue and visual cue for each context."""
    return cues.select_primary_cues(*_read_contexts_and_terms(spark, data_dir))


def meeting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meeting sessions from visual and audio cues, with the top keywords for each."""
    return meetings.detect_meetings(*_read_contexts_and_terms(spark, data_dir))


def write_meeting_minutes(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Use a model to generate the summary, decisions and action items for each meeting."""
    model = model or minutes_model(spark, data_dir)
    return meetings.generate_minutes(
        meeting_sessions(spark, data_dir), _updates(spark, data_dir), model
    )


def daily_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device wear time and meeting time by user, day and zone."""
    return meetings.compute_daily_time_budget(
        *_read_contexts_and_terms(spark, data_dir)
    )


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each spoken question with the scene, objects and place recorded just before it."""
    return recall.get_questions_with_context(
        *_read_contexts_and_terms(spark, data_dir)
    ).drop("second")


def answer_questions(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Use a model to answer each spoken question, given its scene, place and history."""
    model = model or question_model(spark, data_dir)
    return recall.answers(*_read_contexts_and_terms(spark, data_dir), model)


def object_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and where each user last saw each object."""
    return recall.get_last_sightings(_updates(spark, data_dir))


def search_contexts(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Return the top five matching contexts per user and search query."""
    return recall.search(_updates(spark, data_dir), searches)


def similar_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moments, hours or days apart, in which a user saw similar objects."""
    return patterns.similar_moments(_updates(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent objects and keywords across all users, as candidate cue terms."""
    return patterns.estimate_frequent_items(_updates(spark, data_dir))


def frequent_object_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring objects per zone type, as a basis for rules."""
    return patterns.frequent_object_sets(_updates(spark, data_dir))


def hydration_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reminders after an hour with no drinking detected, at most one per user per hour."""
    return reminders.build_hydration_reminders(_updates(spark, data_dir))


def missing_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for users leaving home without an item, with its last known location."""
    return reminders.find_missing_items(read_table(spark, data_dir, "situations"))


def late_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for users still at another location ten minutes before an appointment."""
    return reminders.find_late_risks(*_read_calendar_and_fixes(spark, data_dir))


def calendar_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each appointment against the user's actual location."""
    return calendar.compute_attendance(*_read_calendar_and_fixes(spark, data_dir))


def free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between appointments that are long enough for a block of work."""
    return calendar.free_slots(read_table(spark, data_dir, "calendar_entries"))


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "context_updates")


def _read_contexts_and_terms(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("context_updates", "cue_terms")
    ]


def _read_calendar_and_fixes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("calendar_entries", "gps_fixes")
    ]
