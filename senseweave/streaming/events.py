"""Streams that process individual events without waiting for fusion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.json import to_json_line
from senseweave.functions.time import DAY, MINUTE
from senseweave.operators.cues import build_cue_rules
from senseweave.operators.hazards import RULE_COLUMNS, build_hazard_rules
from senseweave.operators.messages import decode_events, filter_valid_messages
from senseweave.operators.rules import RuleMatcher, Texts, audio_texts, seen
from senseweave.schemas import AUDIO, VISION
from senseweave.sources.sinks import RevisionTable
from senseweave.streaming.dedup import deduplicate_stream
from senseweave.streaming.runner import StreamJob, cached

TREND_WINDOW_SECONDS = 10 * MINUTE
TREND_SLIDE_SECONDS = 5 * MINUTE

_TEXT_MODALITIES = (
    VISION.only("scene_description", "objects"),
    AUDIO.only("transcript"),
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate valid messages by content hash, with no watermark. State holds only the hash."""
    content_columns = ["topic", "user_id", "payload"]
    digest = F.unhex(F.sha2(to_json_line(*content_columns), 256)).alias("digest")
    events = filter_valid_messages(messages).select(
        *content_columns, "event_time", "message_id", digest
    )
    return deduplicate_stream(events, ["digest"]).drop("digest")


def detect_hazard_alerts(messages: DataFrame, hazard_rules: DataFrame) -> DataFrame:
    """Emit one alert per user, second and matched rule, in the batch where it first occurs."""
    columns = (f"rule.{name}" for name in (*RULE_COLUMNS, "recommended_action"))
    matches = build_hazard_rules(hazard_rules).hits(
        decode_events(messages, _TEXT_MODALITIES), _searchable_texts()
    )
    alerts = matches.select("user_id", "event_time", *columns)
    return deduplicate_stream(alerts, ["user_id", "event_time", "rule_id"])


class CueTrends:
    """Maintains event counts per user, cue and sliding event-time window in ``table``.

    Each batch adds its counts to the stored totals for the affected days. The query is stateless,
    so arbitrarily late events are counted and the cue terms can change between runs.
    """

    _KEYS = ("user_id", "window_start", "cue")
    _COUNTS = {
        f"{modality.name}_events": modality.topic for modality in _TEXT_MODALITIES
    }

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        window_seconds: int = TREND_WINDOW_SECONDS,
        slide_seconds: int = TREND_SLIDE_SECONDS,
    ) -> None:
        count_fields = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        schema = f"user_id STRING, window_start TIMESTAMP, cue STRING, {count_fields}"
        day_expr = f"unix_seconds(window_start) div {DAY}"
        self.table = RevisionTable(
            spark, job.path("trends"), schema, self._KEYS, day_expr
        )
        self._window = F.window(
            "event_time", f"{window_seconds} second", f"{slide_seconds} second"
        )
        self._job = job

    def start(self, messages: DataFrame, cue_terms: DataFrame) -> StreamingQuery:
        """Start a query that updates the cue counts from a message stream."""
        process_batch = partial(self._update, build_cue_rules(cue_terms))
        return self._job.each_batch(
            "trends", decode_events(messages, _TEXT_MODALITIES), process_batch
        )

    def _update(self, matcher: RuleMatcher, events: DataFrame, batch_id: int) -> None:
        cues = matcher.explode(
            events, ["topic", "message_id"], _searchable_texts(), ["cue"]
        )
        windowed_counts = cues.groupBy("user_id", self._window, "cue").agg(
            *(
                F.count_if(F.col("topic") == t).alias(name)
                for name, t in self._COUNTS.items()
            )
        )
        counts = windowed_counts.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        totals = [F.sum(name).alias(name) for name in self._COUNTS]
        with cached(counts) as updates:
            existing = self.table.read(batch_id, near=updates).join(
                updates, list(self._KEYS), "left_semi"
            )
            self.table.upsert(
                existing.unionByName(updates).groupBy(*self._KEYS).agg(*totals),
                batch_id,
            )


def _searchable_texts() -> Texts:
    return audio_texts("audio.transcript") | seen(
        "vision.scene_description", "vision.objects"
    )
