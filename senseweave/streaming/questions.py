"""Join each spoken question to the most recent scene from the same user."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.time import DAY, HOUR, bucket_floor, bucket_start_second
from senseweave.operators.cues import QUESTION, build_cue_rules
from senseweave.operators.messages import decode_topic
from senseweave.operators.rules import RuleMatcher, audio_texts
from senseweave.primitives.asof import as_of_join
from senseweave.schemas import AUDIO, VISION
from senseweave.sources.sinks import RevisionTable
from senseweave.streaming.runner import StreamJob, cached

MAX_SCENE_AGE_SECONDS = 30

_INPUT_SCHEMA = (
    "user_id STRING, at TIMESTAMP, message_id BIGINT, text STRING, asks BOOLEAN"
)
_PAIR_SCHEMA = (
    "message_id BIGINT, user_id STRING, asked_at TIMESTAMP, question STRING, "
    "scene_message_id BIGINT, scene_description STRING"
)


class QuestionSceneJoiner:
    """Upserts each question and the latest scene in its lookback window into ``table``.

    Spark's stream-stream join would emit every pair of question and nearby scene, and could not
    retract a match when a better scene arrives late. Instead, both sides are stored in hourly
    partitions, and each batch recomputes an as-of join over the affected time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        within_seconds: int = MAX_SCENE_AGE_SECONDS,
    ) -> None:
        day_partition = f"unix_seconds(asked_at) div {DAY}"
        hour_partition = f"unix_seconds(at) div {HOUR}"
        pair_keys = ["message_id", "asked_at"]
        input_keys = ["message_id", "at", "asks"]
        self.table = RevisionTable(
            spark, job.path("pairs"), _PAIR_SCHEMA, pair_keys, day_partition
        )
        self._inputs = RevisionTable(
            spark, job.path("inputs"), _INPUT_SCHEMA, input_keys, hour_partition
        )
        self._job = job
        self._within = within_seconds

    def start(
        self, audio: DataFrame, video: DataFrame, cue_terms: DataFrame
    ) -> StreamingQuery:
        """Start joining the audio topic of one message stream to the video topic of another."""
        speech = decode_topic(audio, AUDIO.only("transcript"))
        scenes = decode_topic(video, VISION.only("scene_description"))

        def normalize(
            events: DataFrame, text_column: str, is_speech: bool
        ) -> DataFrame:
            return events.selectExpr(
                "user_id",
                "event_time AS at",
                "message_id",
                f"{text_column} AS text",
                f"{is_speech} AS asks",
            )

        inputs = normalize(speech, "transcript", True).union(
            normalize(scenes, "scene_description", False)
        )
        process_batch = partial(self._update, build_cue_rules(cue_terms, QUESTION))
        return self._job.each_batch(
            "pairs", inputs.dropna(subset=["at", "text"]), process_batch
        )

    def _update(self, matcher: RuleMatcher, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            questions = matcher.explode(
                events.filter("asks"), ["message_id"], audio_texts("text"), ["cue"]
            )
            with cached(
                questions.drop("cue").union(events.filter("NOT asks"))
            ) as new_events:
                self._pair(new_events, batch_id)

    def _pair(self, new_events: DataFrame, batch_id: int) -> None:
        self._inputs.upsert(new_events, batch_id)
        questions = new_events.filter("asks")
        scenes = new_events.filter("NOT asks")
        if batch_id:
            # Time buckets are as wide as the lookback window, so a new scene can match stored questions
            # up to one bucket later, and any question can match stored scenes up to one bucket earlier.
            stored_events = self._inputs.read(
                batch_id, near=self._hours_near(new_events)
            )
            questions = questions.unionByName(
                self._near(stored_events.filter("asks"), scenes, [0, 1])
            )
            scenes = scenes.unionByName(
                self._near(stored_events.filter("NOT asks"), new_events, [-1, 0, 1])
            )
        joined_df = as_of_join(
            questions.drop("asks"),
            scenes.drop("asks"),
            ["user_id"],
            row_time="at",
            row_id="message_id",
            fact_time="at",
            fact_id="message_id",
            name="scene",
            within_seconds=self._within,
        )
        pairs = joined_df.filter("scene IS NOT NULL").selectExpr(
            "message_id",
            "user_id",
            "at AS asked_at",
            "text AS question",
            "scene.message_id AS scene_message_id",
            "scene.text AS scene_description",
        )
        self.table.upsert(pairs, batch_id)

    def _cells(self, df: DataFrame, offsets: list[int]) -> DataFrame:
        bucket_start = bucket_start_second("at", self._within)
        buckets = F.array(*(bucket_start + offset * self._within for offset in offsets))
        return df.select("user_id", F.explode(buckets).alias("cell"))

    def _near(
        self, df: DataFrame, reference_df: DataFrame, offsets: list[int]
    ) -> DataFrame:
        bucketed_df = df.withColumn("cell", bucket_start_second("at", self._within))
        buckets = self._cells(reference_df, offsets).distinct()
        return bucketed_df.join(buckets, ["user_id", "cell"], "left_semi").drop("cell")

    def _hours_near(self, new_events: DataFrame) -> DataFrame:
        """Return the start of each hour that overlaps a new event's bucket or an adjacent one."""
        first_hour, last_hour = (
            bucket_floor(F.col("cell") + offset, HOUR)
            for offset in (0, self._within - 1)
        )
        hours = F.explode(F.sequence(first_hour, last_hour, F.lit(HOUR))).alias("hour")
        affected_hours = self._cells(new_events, [-1, 0, 1]).select(hours)
        return affected_hours.select(F.timestamp_seconds("hour").alias("at"))
