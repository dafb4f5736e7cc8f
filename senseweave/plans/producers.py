"""Jobs that publish images, audio clips and GPS fixes as events.

Topics are written as a ``topic_messages`` table, so ``output_dir`` can serve as a downstream job's
``data_dir``. Rerunning a job with the same ``output_dir`` publishes only new inputs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from senseweave.inference.models import Model
from senseweave.operators.fusion import build_contexts
from senseweave.operators.messages import decode_events, decode_topic
from senseweave.plans.defaults import media_model
from senseweave.schemas import AUDIO, LOCATION, VISION, Modality
from senseweave.session import run_concurrently
from senseweave.sources.media import audio_folder, image_folder
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_table, stream_table, table_path
from senseweave.sources.topics import FileTopics
from senseweave.streaming.producers import Producers, summarize_publishing
from senseweave.streaming.runner import await_all


def produce_vision_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    image_dir: str | None = None,
) -> DataFrame:
    """Publish a vision event for each image, from the table or ``image_dir``; skip failures."""
    files_df = (
        image_folder(spark, image_dir)
        if image_dir
        else _read_media_files(spark, data_dir)
    )
    topics, producers = _create_topics_and_producers(
        spark, output_folder(spark, output_dir, "produce_vision_events")
    )
    producers.publish_images(
        files_df, model or media_model(spark, data_dir, bool(image_dir))
    )
    return _read_published_events(topics, VISION, "file_id")


def produce_audio_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    speech_model: Model | None = None,
    text_model: Model | None = None,
    audio_dir: str | None = None,
) -> DataFrame:
    """Publish an audio event for each clip, from the table or ``audio_dir``; skip failures."""
    files_df = (
        audio_folder(spark, audio_dir)
        if audio_dir
        else _read_media_files(spark, data_dir)
    )
    topics, producers = _create_topics_and_producers(
        spark, output_folder(spark, output_dir, "produce_audio_events")
    )
    get_default_model = partial(media_model, spark, data_dir, bool(audio_dir))
    producers.publish_clips(
        files_df, speech_model or get_default_model(), text_model or get_default_model()
    )
    return _read_published_events(topics, AUDIO, "file_id")


def produce_location_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a location event for each timestamped GPS fix, aligned to 15-second buckets."""
    topics, producers = _create_topics_and_producers(
        spark, output_folder(spark, output_dir, "produce_location_events")
    )
    producers.publish_fixes(_read_distinct_fixes(spark, data_dir))
    return _read_published_events(topics, LOCATION, "fix_id")


def run_producers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run the three producers as concurrent streams and summarize published and rejected inputs."""
    topics, producers = _create_topics_and_producers(
        spark, output_folder(spark, output_dir, "run_producers")
    )
    files_df = stream_table(spark, data_dir, "media_files")
    fixes_df = stream_table(spark, data_dir, "gps_fixes")
    await_all(
        *producers.start(
            files_df, files_df, fixes_df, model or media_model(spark, data_dir)
        )
    )
    return summarize_publishing(topics.published(), producers.rejected())


def media_to_contexts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run the pipeline end to end: publish images, clips and GPS fixes, then build contexts."""
    folder = output_folder(spark, output_dir, "media_to_contexts")
    topics, _ = publish_everything(spark, data_dir, folder, model)
    events_df = decode_events(topics.published(), non_finite=True)
    return write_table(build_contexts(events_df), f"{folder}/contexts")


def publish_everything(
    spark: SparkSession, data_dir: str, folder: str, model: Model | None = None
) -> tuple[FileTopics, Producers]:
    """Run the three producers concurrently over the input tables, as one batch each."""
    topics, producers = _create_topics_and_producers(spark, folder)
    files_df, model = _read_media_files(spark, data_dir), model or media_model(
        spark, data_dir
    )
    run_concurrently(
        spark,
        lambda: producers.publish_images(files_df, model),
        lambda: producers.publish_clips(files_df, model, model),
        lambda: producers.publish_fixes(_read_distinct_fixes(spark, data_dir)),
    )
    return topics, producers


def _create_topics_and_producers(
    spark: SparkSession, folder: str
) -> tuple[FileTopics, Producers]:
    topics = FileTopics(spark, table_path(folder, "topic_messages"))
    return topics, Producers(spark, topics, folder)


def _read_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_files")


def _read_distinct_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_fixes").distinct()


def _read_published_events(
    topics: FileTopics, modality: Modality, id_column: str
) -> DataFrame:
    events_df = decode_topic(
        topics.published([modality.topic]), modality, non_finite=True
    )
    return events_df.withColumnRenamed("message_id", id_column).drop("event_time")
