"""Child-safety jobs: model-based safety verdicts and rule-based hazard detection.

The jobs that locate and compare verdicts never call the session's live model. They read logged
replies; to locate the alerts that the safety jobs wrote, use ``stored_verdict_model`` as the model.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from senseweave.inference.models import Model
from senseweave.operators import hazards, media
from senseweave.operators.replies import ALERT_FIELDS
from senseweave.plans.defaults import media_model, recorded_media_model
from senseweave.schemas import AUDIO, VISION
from senseweave.sources.media import (
    MediaFolder,
    audio_folder,
    image_folder,
    media_folders,
)
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import checkpoint, output_folder
from senseweave.sources.tables import read_table
from senseweave.streaming.guard import FolderSafetyMonitor


def audio_safety_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    speech_model: Model | None = None,
    text_model: Model | None = None,
    audio_dir: str | None = None,
) -> DataFrame:
    """Transcribe and classify clips from ``media_files`` or ``audio_dir``; quarantine failures."""
    files = (
        audio_folder(spark, audio_dir).read()
        if audio_dir
        else _read_media_files(spark, data_dir)
    )
    default_model = partial(media_model, spark, data_dir, bool(audio_dir))
    verdicts = media.judge_clips(
        files, speech_model or default_model(), text_model or default_model()
    )
    return _write_verdicts(
        verdicts, "transcript", output_folder(spark, output_dir, "audio_safety_alerts")
    )


def vision_safety_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    image_dir: str | None = None,
) -> DataFrame:
    """Classify images from ``media_files`` or ``image_dir`` for safety; quarantine failures."""
    files = (
        image_folder(spark, image_dir).read()
        if image_dir
        else _read_media_files(spark, data_dir)
    )
    verdicts = media.judge_images(
        files, model or media_model(spark, data_dir, bool(image_dir))
    )
    folder = output_folder(spark, output_dir, "vision_safety_alerts")
    return _write_verdicts(verdicts, "file_path AS media_ref", folder)


def guard_media_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    image_dir: str | None = None,
    audio_dir: str | None = None,
    model: Model | None = None,
    speech_model: Model | None = None,
) -> DataFrame:
    """Classify new files in the users' folders, and write each alert to the outbox once.

    ``image_dir`` and ``audio_dir`` contain one subfolder per user. If neither is set, they default
    to ``vision`` and ``audio`` in ``data_dir``. Reuse the same ``output_dir`` for incremental runs.
    """
    input_folders = media_folders(spark, image_dir, audio_dir) or [
        MediaFolder(spark, f"{data_dir}/{modality.name}", modality.name, None)
        for modality in (VISION, AUDIO)
    ]
    folder = output_folder(spark, output_dir, "guard_media_folders")
    monitor = FolderSafetyMonitor(
        spark, folder, model or media_model(spark, data_dir, True), speech_model
    )
    monitor.check(*input_folders)
    return monitor.verdicts().select(
        "user_id",
        "modality",
        "file_path",
        "size_bytes",
        "first_run",
        *ALERT_FIELDS,
        "error",
    )


def judge_safety_with_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Classify every image and clip for hazards of any kind, and return one table of verdicts."""
    return _verdicts(spark, data_dir, model).select(
        "file_id", "user_id", "modality", "file_path", *ALERT_FIELDS, "error"
    )


def locate_safety_alerts(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Enrich each guardian alert with the wearer's last known position."""
    columns = ("file_id", "user_id", "modified_at AS alerted_at", "urgency", "hazard")
    model = model or recorded_media_model(spark, data_dir)
    alerts = _verdicts(spark, data_dir, model).filter("alert").selectExpr(*columns)
    return hazards.locate_alerts(
        checkpoint(alerts), read_table(spark, data_dir, "gps_fixes")
    )


def rule_model_agreement(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Compare the hazard rules with the safety model, to see what either one misses."""
    files = _read_media_files(spark, data_dir)
    model = model or recorded_media_model(spark, data_dir)
    return hazards.compute_urgency_agreement(
        media.judge_media(files, model),
        media.describe_images(files, model),
        read_table(spark, data_dir, "hazard_rules"),
    )


def detect_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hazards by matching each context's vision and audio data against the hazard rules."""
    return hazards.detections(*_read_contexts_and_rules(spark, data_dir)).drop(
        "second", "rank"
    )


def top_hazard_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one safety record per context, with its most urgent hazard if it has any."""
    return hazards.select_top_alerts(*_read_contexts_and_rules(spark, data_dir))


def hazard_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated detections into episodes, so a guardian is notified once per incident."""
    return hazards.sessionize_detections(
        hazards.detections(*_read_contexts_and_rules(spark, data_dir))
    )


def impact_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate each loud impact that is followed by distress or by silence."""
    return hazards.find_escalated_impacts(*_read_contexts_and_rules(spark, data_dir))


def corroborated_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hazards detected in both audio and vision at about the same time."""
    return hazards.find_corroborated_hazards(
        hazards.detections(*_read_contexts_and_rules(spark, data_dir))
    )


def _read_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_files")


def _read_contexts_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("context_updates", "hazard_rules")
    ]


def _verdicts(spark: SparkSession, data_dir: str, model: Model | None) -> DataFrame:
    return media.judge_media(
        _read_media_files(spark, data_dir), model or media_model(spark, data_dir)
    )


def _write_verdicts(verdicts: DataFrame, subject_expr: str, folder: str) -> DataFrame:
    """Write the verdicts, then quarantine failures from that table to avoid rerunning inference."""
    output_df = verdicts.selectExpr(
        "file_id",
        "user_id",
        subject_expr,
        *ALERT_FIELDS,
        "error",
        media.ERROR_DETAIL_SQL,
    )
    written_df = write_table(output_df, f"{folder}/verdicts")
    write_table(
        written_df.filter("error IS NOT NULL").drop(*ALERT_FIELDS),
        f"{folder}/quarantine",
    )
    return written_df.drop("detail")
