"""Jobs that analyze users' GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from senseweave.operators import movement, places
from senseweave.sources.tables import read_table


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's GPS fixes into visits with arrival and departure times."""
    return movement.detect_visits(read_table(spark, data_dir, "gps_fixes"))


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's travel times, so the assistant can suggest when to leave."""
    return movement.travel_times(read_table(spark, data_dir, "gps_fixes"))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance traveled per user and day, excluding GPS jumps."""
    return movement.daily_distance(read_table(spark, data_dir, "gps_fixes"))


def stationary_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of at least an hour in which a user was nearly stationary."""
    return movement.stationary_spells(read_table(spark, data_dir, "gps_fixes"))


def discover_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each user's significant places from raw coordinates."""
    return places.discover(read_table(spark, data_dir, "gps_fixes"))
