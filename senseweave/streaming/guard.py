"""Monitor media folders for child safety hazards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.inference.models import Model
from senseweave.operators import media
from senseweave.schemas import VISION
from senseweave.session import run_concurrently
from senseweave.sources.media import MediaFolder
from senseweave.sources.sinks import BATCH_COLUMN, BatchLog
from senseweave.streaming.journal import Journal

_FILE_SCHEMA = "file_id BIGINT, user_id STRING, modality STRING, file_path STRING, modified_at TIMESTAMP"
_ALERT_SCHEMA = (
    "urgency STRING, hazard STRING, evidence STRING, recommended_action STRING"
)
_FAILURE_SCHEMA = "error STRING, detail STRING"
_VERDICT_SCHEMA = (
    f"{_FILE_SCHEMA}, size_bytes BIGINT, alert BOOLEAN, {_ALERT_SCHEMA}, status STRING, confidence DOUBLE, "
    f"{_FAILURE_SCHEMA}"
)


class FolderSafetyMonitor:
    """Classifies each file once, writing JSON alerts to ``outbox`` and failures to ``quarantine``.

    Verdicts are persisted before delivery, so retrying an interrupted check does not rerun
    inference, and each alert is written to the outbox exactly once. ``model`` classifies images
    and transcripts; it also transcribes audio clips unless ``speech_model`` is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        speech_model: Model | None = None,
    ) -> None:
        outbox_schema = f"{_FILE_SCHEMA}, {_ALERT_SCHEMA}, confidence DOUBLE"
        self.outbox = BatchLog(spark, f"{folder}/outbox", outbox_schema, "json")
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{_FILE_SCHEMA}, {_FAILURE_SCHEMA}"
        )
        self._verdicts = Journal(
            spark, f"{folder}/verdicts", _VERDICT_SCHEMA, self._deliver
        )
        self._model = model
        self._speech_model = speech_model or model

    def check(self, *folders: MediaFolder) -> None:
        """Classify new files. Files processed by an earlier check are not opened."""
        processed_ids = self._verdicts.seen()
        new_files = (
            (folder.modality, folder.read(without=processed_ids)) for folder in folders
        )
        if verdict_dfs := [
            self._judge(modality, df) for modality, df in new_files if not df.isEmpty()
        ]:
            verdicts = reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                verdict_dfs,
            )
            self._verdicts.add(verdicts.selectExpr("*", media.ERROR_DETAIL_SQL))

    def verdicts(self) -> DataFrame:
        """Return all verdicts. ``first_run`` is a 1-based index of checks that found new files."""
        log_df = self._verdicts.log.read_numbered()
        return log_df.withColumn("first_run", F.col(BATCH_COLUMN).cast("int") + 1).drop(
            BATCH_COLUMN
        )

    def _judge(self, modality: str, files: DataFrame) -> DataFrame:
        files = files.withColumn("size_bytes", F.length("content").cast("bigint"))
        if modality == VISION.name:
            return media.judge_images(files, self._model)
        return media.judge_clips(files, self._speech_model, self._model)

    def _deliver(self, verdicts: DataFrame, batch_id: int) -> None:
        run_concurrently(
            verdicts.sparkSession,
            lambda: self.outbox.append(verdicts.filter("alert"), batch_id),
            lambda: self.quarantine.append(
                verdicts.filter("error IS NOT NULL"), batch_id
            ),
        )
