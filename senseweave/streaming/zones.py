"""Detect when a user moves from one zone type to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.text import is_filled
from senseweave.operators.messages import decode_topic
from senseweave.primitives.ordered import OrderedGroups, max_before
from senseweave.schemas import LOCATION
from senseweave.session import run_concurrently
from senseweave.sources.sinks import BatchLog, RevisionTable
from senseweave.streaming.runner import StreamJob, cached

_USER_BUCKET_EXPR = "pmod(hash(user_id), 16)"
_ZONE_SCHEMA = "user_id STRING, event_time TIMESTAMP, zone_type STRING"
_CHANGE_SCHEMA = (
    "message_id BIGINT, user_id STRING, event_time TIMESTAMP, previous_time TIMESTAMP, "
    "from_zone STRING, to_zone STRING, place_label STRING"
)


class ZoneChangeSink:
    """Appends zone transitions to ``changes`` and upserts each user's current zone into ``zones``.

    Events are processed in message order and accepted only if they are newer than all preceding
    events. The last accepted event is therefore a running maximum, which can be computed without
    fitting all of a user's events in one task.
    """

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        self.changes = BatchLog(spark, job.path("changes"), _CHANGE_SCHEMA)
        self.zones = RevisionTable(
            spark, job.path("zones"), _ZONE_SCHEMA, ["user_id"], _USER_BUCKET_EXPR
        )
        self._spark = spark
        self._job = job

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start the streaming query. Micro-batches must arrive in message order."""
        decoded_df = decode_topic(messages, LOCATION.only("zone_type", "place_label"))
        events = decoded_df.filter(F.isnotnull("event_time") & is_filled("zone_type"))
        return self._job.each_batch(
            "changes", events.drop("source", "timestamp"), self._update
        )

    def _update(self, events: DataFrame, batch_id: int) -> None:
        first_message = F.expr("min((message_id, zone_type, place_label)) AS first")
        deduplicated_df = events.groupBy("user_id", "event_time").agg(first_message)
        flattened_df = deduplicated_df.selectExpr(
            "user_id", "event_time", "first.*", "true AS is_new"
        )
        with cached(flattened_df) as new_events:
            self._note_moves(new_events, batch_id)

    def _note_moves(self, new_events: DataFrame, batch_id: int) -> None:
        user_ids = new_events.select("user_id").distinct()
        state_df = self.zones.read(batch_id, near=new_events).join(user_ids, "user_id")
        events = new_events.unionByName(
            state_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )

        # Break event time ties in favor of the stored event.
        sort_key = F.expr("(event_time, NOT is_new AS remembered, zone_type)")
        ordered_groups = OrderedGroups.of(events, ["user_id"], ["is_new", "message_id"])
        transitions = (
            ordered_groups.scan(last=max_before(sort_key))
            .result()
            .filter("event_time > last.event_time AND zone_type != last.zone_type")
            .selectExpr(
                "message_id",
                "user_id",
                "event_time",
                "last.event_time AS previous_time",
                "last.zone_type AS from_zone",
                "zone_type AS to_zone",
                "place_label",
            )
        )
        latest_events = events.groupBy("user_id").agg(F.max(sort_key).alias("now"))
        current_zones = latest_events.select(
            "user_id", "now.event_time", "now.zone_type"
        )
        run_concurrently(
            self._spark,
            lambda: self.changes.append(transitions, batch_id),
            lambda: self.zones.upsert(current_zones, batch_id),
        )
