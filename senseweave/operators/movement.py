"""Derive visits, trips, distance and stationary periods from each user's position fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import first_non_null
from senseweave.functions.geo import haversine_metres, has_valid_coordinates
from senseweave.functions.text import is_filled
from senseweave.functions.time import HOUR, MINUTE, seconds_between, utc_date
from senseweave.primitives.fold import fold
from senseweave.primitives.ordered import (
    OrderedGroups,
    latest,
    previous_row,
    running_count,
)
from senseweave.sources.storage import checkpoint

MAX_GAP_SECONDS = 30 * MINUTE
MAX_TRIP_SECONDS = 2 * HOUR
MAX_METRES_PER_SECOND = 60
STATIONARY_RADIUS_METRES = 100
MIN_STATIONARY_SECONDS = HOUR

_ANCHOR_TYPE = "STRUCT<fix_id BIGINT, latitude DOUBLE, longitude DOUBLE>"


def detect_visits(
    fixes: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's fixes into visits, splitting on a place label change or long gap."""
    is_same_visit = (F.col("before.place_label") == F.col("place_label")) & (
        _seconds_since_previous_fix() <= max_gap_seconds
    )
    sessionized = (
        _build_user_tracks(_filter_labelled_fixes(fixes), "place_label", "zone_type")
        .scan(before=previous_row("captured_at", "place_label"))
        .scan(
            first_fix_id=latest(F.when(is_same_visit, None).otherwise(F.col("fix_id")))
        )
    )
    by_visit = sessionized.result().groupBy("first_fix_id", "user_id", "place_label")
    return by_visit.agg(
        first_non_null("zone_type", F.struct("captured_at", "fix_id")).alias(
            "zone_type"
        ),
        F.min("captured_at").alias("arrived_at"),
        F.max("captured_at").alias("left_at"),
        F.count("*").alias("fixes"),
    )


def stays_with_next_place(
    visits: DataFrame, within_seconds: int = MAX_TRIP_SECONDS
) -> DataFrame:
    """Return non-transit visits with the ``next_place`` visited.

    ``next_place`` is null unless it is a different place reached at most ``within_seconds`` later.
    """
    stays = checkpoint(
        visits.filter("zone_type != 'transit'")
        .drop("zone_type", "fixes")
        .withColumn("backwards", F.expr("(-unix_micros(arrived_at), ~first_fix_id)"))
    )
    stays_by_user = OrderedGroups.of(stays, ["user_id"], ["backwards"])
    with_next = stays_by_user.scan(
        next=previous_row("place_label", "arrived_at")
    ).result()
    is_transition = F.expr("next.place_label != place_label") & (
        seconds_between("left_at", "next.arrived_at") <= within_seconds
    )
    next_place = F.when(is_transition, F.col("next.place_label"))
    return with_next.withColumn("next_place", next_place).drop("next", "backwards")


def travel_times(
    fixes: DataFrame, max_trip_seconds: int = MAX_TRIP_SECONDS
) -> DataFrame:
    """Compute the trip count and the exact median and maximum duration per user and route."""
    tracks = _build_user_tracks(
        _filter_labelled_fixes(fixes).filter("zone_type != 'transit'"), "place_label"
    )
    with_previous = tracks.scan(
        before=previous_row("captured_at", "place_label")
    ).result()
    trips = with_previous.select(
        "user_id",
        F.col("before.place_label").alias("origin"),
        F.col("place_label").alias("destination"),
        _seconds_since_previous_fix().alias("seconds"),
        "fix_id",
    ).filter(f"origin != destination AND seconds > 0 AND seconds <= {max_trip_seconds}")

    route_key = ["user_id", "origin", "destination"]
    # Spark's median holds a whole group in memory, so the trips are ranked instead.
    by_route = OrderedGroups.of(checkpoint(trips), route_key, ["seconds", "fix_id"])
    trips = (
        by_route.scan(rank=running_count()).with_totals([], total=F.count("*")).result()
    )
    median = F.expr("avg(seconds) FILTER (WHERE 2 * rank BETWEEN total AND total + 2)")
    return trips.groupBy(*route_key).agg(
        F.count("*").alias("trips"),
        median.alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def daily_distance(
    fixes: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_speed: float = MAX_METRES_PER_SECOND,
) -> DataFrame:
    """Compute the distance travelled in metres per user and UTC day.

    Segments faster than ``max_speed`` are excluded from the distance and counted as ``jumps``.
    """
    tracks = _build_user_tracks(
        fixes.filter(has_valid_coordinates()), "latitude", "longitude"
    )
    with_previous = tracks.scan(
        before=previous_row("captured_at", "latitude", "longitude")
    ).result()

    day = utc_date(F.unix_seconds("captured_at"))
    gap_seconds = _seconds_since_previous_fix()
    is_segment = (
        (utc_date(F.unix_seconds("before.captured_at")) == day)
        & (gap_seconds > 0)
        & (gap_seconds <= max_gap_seconds)
    )
    distance = F.when(
        is_segment, haversine_metres("before", F.struct("latitude", "longitude"))
    )
    segments = with_previous.withColumns(
        {"fix_date": day, "length": distance, "reach": gap_seconds * max_speed}
    )
    return segments.groupBy("user_id", "fix_date").agg(
        F.count("*").alias("fixes"),
        F.expr("count_if(length > reach) AS jumps"),
        F.expr("sum(if(length <= reach, length, 0)) AS metres"),
    )


def stationary_spells(
    fixes: DataFrame,
    radius_metres: float = STATIONARY_RADIUS_METRES,
    min_seconds: int = MIN_STATIONARY_SECONDS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Find periods of at least ``min_seconds`` spent within ``radius_metres`` of an anchor.

    The anchor is the user's first fix in the period.
    """

    def update_anchor(anchor: Column, fix: Column) -> Column:
        new_anchor = F.struct(fix["fix_id"], fix["latitude"], fix["longitude"]).cast(
            _ANCHOR_TYPE
        )
        return F.when(haversine_metres(anchor, fix) <= radius_metres, anchor).otherwise(
            new_anchor
        )

    # Two fixes more than twice the radius apart cannot share an anchor.
    distance = haversine_metres("before", F.struct("latitude", "longitude"))
    is_boundary = (_seconds_since_previous_fix() > max_gap_seconds) | (
        distance > 2 * radius_metres + 1
    )
    tracks = (
        _build_user_tracks(
            fixes.filter(has_valid_coordinates()), "latitude", "longitude"
        )
        .scan(before=previous_row("captured_at", "latitude", "longitude"))
        .transform(lambda df: df.withColumn("breaks", is_boundary).drop("before"))
    )
    anchored = fold(
        tracks, update_anchor, f"anchor {_ANCHOR_TYPE}", opens="breaks"
    ).result()
    by_period = anchored.withColumn("anchor_fix_id", F.col("anchor.fix_id")).groupBy(
        "anchor_fix_id", "user_id"
    )
    return by_period.agg(
        F.min("captured_at").alias("started_at"),
        F.max("captured_at").alias("ended_at"),
        F.expr("max(latitude) FILTER (WHERE fix_id = anchor_fix_id) AS latitude"),
        F.expr("max(longitude) FILTER (WHERE fix_id = anchor_fix_id) AS longitude"),
        F.count("*").alias("fixes"),
    ).filter(seconds_between("started_at", "ended_at") >= min_seconds)


def _build_user_tracks(fixes: DataFrame, *columns: str) -> OrderedGroups:
    """Deduplicate timestamped fixes and group them by user, ordered by capture time."""
    timestamped = fixes.filter("captured_at IS NOT NULL")
    deduplicated = timestamped.select(
        "user_id", "captured_at", "fix_id", *columns
    ).distinct()
    return OrderedGroups.of(deduplicated, ["user_id"], ["captured_at", "fix_id"])


def _filter_labelled_fixes(fixes: DataFrame) -> DataFrame:
    return fixes.filter(is_filled("place_label")).withColumn(
        "place_label", F.lower("place_label")
    )


def _seconds_since_previous_fix() -> Column:
    return seconds_between("before.captured_at", "captured_at")
