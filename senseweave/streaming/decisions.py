"""Streaming decisions on incoming situations, with exactly-once notification delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.time import bucket_start_second, format_event_time
from senseweave.inference.models import Model
from senseweave.operators import decisions, situations
from senseweave.operators.messages import filter_valid_messages
from senseweave.session import run_concurrently
from senseweave.sources.sinks import BatchLog, append_run
from senseweave.streaming.dedup import deduplicate_stream
from senseweave.streaming.runner import StreamJob, cached
from senseweave.streaming.watermark import (
    DEFAULT_WATERMARK,
    Watermark,
    get_last_watermark,
)

_SITUATION_REF_SCHEMA = "situation_id BIGINT, user_id STRING, timestamp_end STRING"
_NOTIFICATION_SCHEMA = (
    "decision STRING, action_type STRING, priority STRING, message STRING"
)
_FAILURE_SCHEMA = "error STRING, body STRING, failure STRING"


class Notifier:
    """Appends notifications to ``outbox`` as JSON, and failed situations to ``quarantine``.

    Each batch's decisions go to a write-ahead log first, so a replay delivers the same
    notifications even if the model is non-deterministic.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, model: Model) -> None:
        self.outbox = BatchLog(
            spark,
            job.path("outbox"),
            f"{_SITUATION_REF_SCHEMA}, {_NOTIFICATION_SCHEMA}",
            "json",
        )
        self.quarantine = BatchLog(
            spark, job.path("quarantine"), f"{_SITUATION_REF_SCHEMA}, {_FAILURE_SCHEMA}"
        )
        journal_schema = f"{_SITUATION_REF_SCHEMA}, should_act BOOLEAN, {_NOTIFICATION_SCHEMA}, {_FAILURE_SCHEMA}"
        self._decisions = BatchLog(spark, job.path("journal"), journal_schema)
        self._spark = spark
        self._job = job
        self._model = model

    def follow_situations(self, stream: DataFrame) -> StreamingQuery:
        """Start a query that evaluates each situation once, ignoring duplicates however late."""
        deduplicated = deduplicate_stream(
            situations.extract_features(stream), situations.SITUATION_KEY
        )
        return self._job.each_batch("decisions", deduplicated, self._decide)

    def follow_topics(
        self,
        messages: DataFrame,
        read_calendar: Callable[[], DataFrame],
        watermark: Watermark = DEFAULT_WATERMARK,
    ) -> StreamingQuery:
        """Fuse messages into contexts, aggregate those into situations, and evaluate each one.

        Both windowed aggregations share one watermark. A situation is evaluated when its five-minute
        window closes, and its state is then evicted. The calendar is reloaded for every batch.
        """
        fused = watermark.fuse(messages, self._job, "decisions")
        contexts = fused.selectExpr(
            "user_id",
            "window",
            "unix_seconds(window.start) AS second",
            *situations.CONTEXT_FIELDS,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Repartition first: Spark fails to cache these rows with the aggregation's sort order.
            with cached(
                batch_df.repartition("user_id", "window.start")
            ) as closed_windows:
                situations_df = situations.build_situations(
                    closed_windows, read_calendar()
                )
                self._decide(situations.extract_features(situations_df), batch_id)

        windows = situations.aggregate_context_windows(contexts, F.col("window"))
        return self._job.each_batch("decisions", windows, process_batch)

    def report_open_situations(
        self, messages: DataFrame, query: StreamingQuery
    ) -> None:
        """Append to ``open_situations`` the situations that the watermark has not yet closed.

        ``query`` must have terminated after consuming ``messages``. No-op if it ran no batches.
        """
        watermark = get_last_watermark(query)
        if watermark is None:
            return
        window_end = (
            bucket_start_second("event_time", situations.WINDOW_SECONDS)
            + situations.WINDOW_SECONDS
        )
        pending = filter_valid_messages(messages).filter(
            window_end > F.unix_seconds(watermark)
        )
        report = pending.select(
            "user_id", format_event_time(window_end).alias("timestamp_end"), watermark
        )
        append_run(report.distinct(), self._job.path("open_situations"))

    def _decide(self, features: DataFrame, batch_id: int) -> None:
        results_df = decisions.decide(features, self._model)
        journaled_df = self._decisions.journal(features, results_df, batch_id)
        run_concurrently(
            self._spark,
            lambda: self.outbox.append(
                decisions.select_notifications(journaled_df), batch_id
            ),
            lambda: self.quarantine.append(
                journaled_df.filter("error IS NOT NULL"), batch_id
            ),
        )
