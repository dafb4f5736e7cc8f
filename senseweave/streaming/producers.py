"""Producers that publish images, audio clips and location fixes as JSON messages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.inference.models import Model
from senseweave.operators import events
from senseweave.operators.messages import encode_messages
from senseweave.schemas import AUDIO, LOCATION, TOPICS, VISION, Modality
from senseweave.session import run_concurrently
from senseweave.sources.media import MediaFolder
from senseweave.sources.sinks import BatchLog
from senseweave.sources.topics import Topics
from senseweave.streaming.dedup import deduplicate_stream
from senseweave.streaming.journal import Journal
from senseweave.streaming.runner import StreamJob, cached

Inputs = DataFrame | MediaFolder
BatchTransform = Callable[[DataFrame], DataFrame]

_REJECT_SCHEMA = (
    "topic STRING, input_id BIGINT, user_id STRING, reason STRING, detail STRING"
)


class Producers:
    """Publishes inputs to ``topics`` and quarantines failures under ``folder``.

    Each batch's outcomes are journaled before publishing, so a replay skips inference and
    publishes the same events even if the model is nondeterministic. The ``publish`` methods
    process only inputs that are not yet in the journal. Streaming queries assign their own batch
    IDs, so they must not share a folder with those methods. Streamed location fixes need no
    journal: they involve no inference, so replays are deterministic.
    """

    def __init__(self, spark: SparkSession, topics: Topics, folder: str) -> None:
        self._spark = spark
        self._topics = topics
        self._folder = folder

    def publish_images(self, files: Inputs, model: Model) -> None:
        """Describe new images and publish them as vision events."""
        self._publish_new(VISION, files, partial(events.vision_attempts, model=model))

    def publish_clips(
        self, files: Inputs, speech_model: Model, text_model: Model
    ) -> None:
        """Transcribe and summarize new clips, and publish them as audio events."""
        transform = partial(
            events.audio_attempts, speech_model=speech_model, text_model=text_model
        )
        self._publish_new(AUDIO, files, transform)

    def publish_fixes(self, distinct_fixes: DataFrame) -> None:
        """Publish new fixes as location events."""
        self._publish_new(LOCATION, distinct_fixes, events.location_attempts)

    def start(
        self,
        images: Inputs,
        clips: Inputs,
        fixes: DataFrame,
        model: Model,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start one query per input stream or folder, so producers fail independently."""
        start_producer = partial(self._follow, StreamJob(self._folder, interval))
        return [
            start_producer(
                VISION, images, lambda files: events.vision_attempts(files, model)
            ),
            start_producer(
                AUDIO, clips, lambda files: events.audio_attempts(files, model, model)
            ),
            start_producer(
                LOCATION,
                deduplicate_stream(fixes, ["fix_id"]),
                events.location_attempts,
            ),
        ]

    def rejected(self) -> DataFrame:
        """Return all quarantined inputs, with the reason and the raw response or error."""
        return reduce(
            DataFrame.union, (self._quarantine(topic).read() for topic in TOPICS)
        )

    def _quarantine(self, topic: str) -> BatchLog:
        return BatchLog(
            self._spark, f"{self._folder}/quarantine/{topic}", _REJECT_SCHEMA
        )

    def _journal(self, modality: Modality) -> Journal:
        id_fields = f"{_id_column(modality)} BIGINT, user_id STRING"
        schema = f"{id_fields}, {modality.event_schema}, error STRING, detail STRING"
        path = f"{self._folder}/journal/{modality.topic}"
        return Journal(self._spark, path, schema, partial(self._deliver, modality))

    def _publish_new(
        self, modality: Modality, inputs: Inputs, transform: BatchTransform
    ) -> None:
        journal = self._journal(modality)
        join_key = _id_column(modality)
        processed_ids = journal.seen()
        if isinstance(inputs, MediaFolder):
            inputs = inputs.read(without=processed_ids)
        elif processed_ids is not None:
            inputs = inputs.join(processed_ids, join_key, "anti")
        if processed_ids is None or not inputs.isEmpty():
            journal.add(transform(inputs))

    def _follow(
        self,
        job: StreamJob,
        modality: Modality,
        inputs: Inputs,
        transform: BatchTransform,
    ) -> StreamingQuery:
        if isinstance(inputs, MediaFolder):
            poll = partial(self._publish_new, modality, inputs, transform)
            return job.repeatedly(self._spark, modality.topic, poll)

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if modality is LOCATION:
                with cached(transform(batch_df)) as outcomes:
                    self._deliver(modality, outcomes, batch_id)
            else:
                outcomes = self._journal(modality).log.journal(
                    batch_df, transform(batch_df), batch_id
                )
                self._deliver(modality, outcomes, batch_id)

        return job.each_batch(modality.topic, inputs, publish_batch)

    def _deliver(self, modality: Modality, outcomes: DataFrame, batch_id: int) -> None:
        topic = modality.topic
        id_column = _id_column(modality)
        messages = encode_messages(
            outcomes.filter("error IS NULL"), modality, id_column
        )
        rejected_df = outcomes.filter("error IS NOT NULL").selectExpr(
            f"'{topic}' AS topic",
            f"{id_column} AS input_id",
            "user_id",
            "error AS reason",
            "detail",
        )
        run_concurrently(
            self._spark,
            lambda: self._topics.publish(messages, topic, batch_id),
            lambda: self._quarantine(topic).append(rejected_df, batch_id),
        )


def _id_column(modality: Modality) -> str:
    return "fix_id" if modality is LOCATION else "file_id"


def summarize_publishing(published_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return published and rejected counts and the published time range per topic and user."""
    event_times = published_df.selectExpr(
        "topic", "user_id", "get_json_object(payload, '$.timestamp') AS at"
    )
    inputs = event_times.unionByName(rejected_df, allowMissingColumns=True)
    return inputs.groupBy("topic", "user_id").agg(
        F.count_if(F.isnull("reason")).alias("published"),
        F.count("reason").alias("rejected"),
        F.min("at").alias("first_timestamp"),
        F.max("at").alias("last_timestamp"),
    )
