"""Streaming tables of device wear sessions and feed outages.

A late event can merge, shorten or delete rows emitted much earlier. The tables therefore store
daily segments, and each batch recomputes only those of the affected users and days. Segments are
merged across day boundaries on read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.time import DAY, MINUTE, bucket_floor, bucket_start_second
from senseweave.operators.messages import filter_valid_messages
from senseweave.primitives.timeline import merge_spans, span_cell
from senseweave.schemas import BUCKET_SECONDS, MODALITIES, TOPICS
from senseweave.sources.sinks import RevisionTable
from senseweave.streaming.runner import StreamJob, cached

SESSION_GAP_SECONDS = 5 * MINUTE
MIN_OUTAGE_BUCKETS = 4

_SESSION_SEGMENT_SCHEMA = (
    "user_id STRING, day BIGINT, first_second BIGINT, last_second BIGINT"
)
_BITMAP_BITS = 63


class WearSessions:
    """Sessionizes each user's events by inactivity gap."""

    _COUNTS = ("events", *(f"{modality.name}_events" for modality in MODALITIES))

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        schema = f"{_SESSION_SEGMENT_SCHEMA}, {', '.join(f'{n} BIGINT' for n in self._COUNTS)}"
        keys = ["user_id", "day", "first_second"]
        self._pieces = RevisionTable(spark, job.path("sessions"), schema, keys, "day")
        self._job = job
        self._gap = gap_seconds

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that updates the sessions from a message stream."""
        events = filter_valid_messages(messages).selectExpr(
            "user_id", "topic", "unix_seconds(event_time) AS second"
        )
        return self._job.each_batch("sessions", events, self._update)

    def read(self) -> DataFrame:
        """Return the current snapshot of all sessions."""
        return self._merged(self._pieces.read(), ["user_id"]).selectExpr(
            "user_id",
            "timestamp_seconds(first_second) AS started_at",
            "timestamp_seconds(last_second) AS ended_at",
            *self._COUNTS,
        )

    def _update(self, events: DataFrame, batch_id: int) -> None:
        time_bin = span_cell("second", self._gap)
        segments = events.groupBy(
            "user_id", F.expr(f"second div {DAY} AS day"), time_bin
        ).agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("events"),
            *(
                F.expr(f"count_if(topic = '{m.topic}') AS {m.name}_events")
                for m in MODALITIES
            ),
        )
        join_keys = ["user_id", "day"]
        with cached(segments.drop("cell")) as updates:
            existing = self._pieces.read(batch_id, near=updates).join(
                updates, join_keys, "left_semi"
            )
            self._pieces.replace(
                existing,
                self._merged(existing.unionByName(updates), join_keys),
                batch_id,
            )

    def _merged(self, segments: DataFrame, keys: list[str]) -> DataFrame:
        return merge_spans(
            segments, keys, self._gap, **dict.fromkeys(self._COUNTS, F.sum)
        )


class FeedOutages:
    """Tracks runs of consecutive buckets in which one of a user's feeds is missing.

    The streaming state is one bucket bitmap per user, time block and topic. Each bitmap overlaps
    the adjacent blocks just enough to determine, from that block alone, which of its buckets
    belong to a run of at least ``min_buckets``.
    """

    def __init__(
        self, spark: SparkSession, job: StreamJob, min_buckets: int = MIN_OUTAGE_BUCKETS
    ) -> None:
        if not 1 <= min_buckets <= 16:
            raise ValueError(
                "min_buckets must be from 1 to 16; filter the table for longer runs."
            )
        schema = f"{_SESSION_SEGMENT_SCHEMA}, topic STRING, block BIGINT"
        keys = ["user_id", "day", "topic", "first_second"]
        self._pieces = RevisionTable(spark, job.path("outages"), schema, keys, "day")
        self._job = job
        self._margin = min_buckets - 1
        self._block_buckets = _BITMAP_BITS - 2 * self._margin
        self._block_seconds = self._block_buckets * BUCKET_SECONDS

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that updates the outages from a message stream."""
        overlap = self._margin * BUCKET_SECONDS
        events = filter_valid_messages(messages).withColumn(
            "bucket", bucket_start_second("event_time")
        )
        blocks = self._blocks_between(
            F.col("bucket") - overlap, F.col("bucket") + overlap
        )
        bit = f"shiftleft(1L, int((bucket - block + {overlap}) div {BUCKET_SECONDS}))"
        bitmaps = (
            events.withColumn("block", blocks)
            .groupBy("user_id", "block")
            .agg(
                *(
                    F.expr(f"bit_or(if(topic = '{t}', {bit}, 0L)) AS {t}")
                    for t in TOPICS
                )
            )
        )
        return self._job.each_batch("outages", bitmaps, self._update, mode="update")

    def read(self) -> DataFrame:
        """Return the current snapshot of all outages."""
        return merge_spans(
            self._pieces.read(), ["user_id", "topic"], BUCKET_SECONDS
        ).selectExpr(
            "user_id",
            "topic",
            "timestamp_seconds(first_second) AS started_at",
            f"timestamp_seconds(last_second + {BUCKET_SECONDS}) AS ended_at",
            f"(last_second - first_second) div {BUCKET_SECONDS} + 1 AS buckets",
        )

    def _update(self, bitmaps: DataFrame, batch_id: int) -> None:
        join_keys = ["user_id", "day", "block"]
        with cached(bitmaps.withColumn("day", F.expr(f"block div {DAY}"))) as updates:
            existing = self._pieces.read(batch_id, near=updates).join(
                updates, join_keys, "left_semi"
            )
            segments = merge_spans(
                self._outage_buckets(updates), [*join_keys, "topic"], BUCKET_SECONDS
            )
            self._pieces.replace(existing, segments, batch_id)

    def _outage_buckets(self, bitmaps: DataFrame) -> DataFrame:
        """Explode block bitmaps into one span per topic and bucket that is part of an outage."""
        missing_masks = ", ".join(
            f"'{topic}', ({' | '.join(TOPICS)}) & ~{topic}" for topic in TOPICS
        )
        shifts = range(self._margin + 1)
        run_starts = reduce(
            Column.bitwiseAND, (F.shiftright("lacking", n) for n in shifts)
        )
        in_run = reduce(Column.bitwiseOR, (F.shiftleft(run_starts, n) for n in shifts))
        bucket_start = f"block + offset * {BUCKET_SECONDS}"
        return (
            bitmaps.selectExpr(
                "*", f"explode(map({missing_masks})) AS (topic, lacking)"
            )
            .withColumn("in_run", F.shiftright(in_run, self._margin))
            .filter("in_run != 0")
            .withColumn(
                "offset", F.expr(f"explode(sequence(0, {self._block_buckets - 1}))")
            )
            .filter("getbit(in_run, offset) = 1")
            .selectExpr(
                "*", f"{bucket_start} AS first_second", f"{bucket_start} AS last_second"
            )
        )

    def _blocks_between(self, start: Column, end: Column) -> Column:
        bounds = (bucket_floor(second, self._block_seconds) for second in (start, end))
        return F.explode(F.sequence(*bounds, F.lit(self._block_seconds)))
