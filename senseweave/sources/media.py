"""Read folders of images and audio clips into DataFrames with the ``media_files`` schema.

Spark's file sources skip empty files and names that start with a dot or an underscore, such as a
camera's ``_DSC0001.JPG``, so the executors list the folders and read the files directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.functions.media import media_status
from senseweave.schemas import AUDIO, DEFAULT_USER_ID, MEDIA_FILE_SCHEMA, VISION
from senseweave.session import register_package_by_value
from senseweave.sources.storage import StoragePath, checkpoint, resolve_filesystem

_TASK_BYTES = 128 * 1024**2
_BATCH_BYTES = 8 * 1024**2
_ENTRY_SCHEMA = (
    "folder STRING, name STRING, is_file BOOLEAN, size BIGINT, modified_at TIMESTAMP"
)


def folder_file_id() -> Column:
    """Derive an id for a file in a folder by hashing its user id, modality and path."""
    return F.xxhash64("user_id", "modality", "file_path")


@dataclass(frozen=True)
class MediaFolder:
    """The files of one modality directly inside ``path``, matched by case-insensitive extension.

    With ``user_id=None``, the folder holds one subfolder per user, named by the user's id. A
    missing folder is treated as empty.
    """

    spark: SparkSession
    path: str
    modality: str
    user_id: str | None = DEFAULT_USER_ID

    def read(self, without: DataFrame | None = None) -> DataFrame:
        """List files eagerly, excluding the ``file_id``s in ``without``, and read them lazily.

        A file that can't be read has null ``content``.
        """
        register_package_by_value()
        root = StoragePath(self.spark, self.path).absolute()
        parallelism = self.spark.sparkContext.defaultParallelism
        root_df = self.spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
        entries_df = root_df.mapInArrow(partial(_list_folders, root), _ENTRY_SCHEMA)
        if self.user_id is None:
            user_folders_df = (
                entries_df.filter("NOT is_file")
                .select("name")
                .repartition(parallelism, "name")
            )
            entries_df = user_folders_df.mapInArrow(
                partial(_list_folders, root), _ENTRY_SCHEMA
            )

        user_id_col = F.col("folder") if self.user_id is None else F.lit(self.user_id)
        files_df = (
            entries_df.withColumnRenamed("name", "file_path")
            .withColumns({"user_id": user_id_col, "modality": F.lit(self.modality)})
            .filter(
                F.col("is_file") & (media_status("modality", "file_path") == "accepted")
            )
            .withColumn("file_id", folder_file_id())
        )
        files_df = checkpoint(
            files_df if without is None else files_df.join(without, "file_id", "anti")
        )
        num_files, total_bytes = files_df.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        num_partitions = max(
            1, min(num_files, max(parallelism, total_bytes // _TASK_BYTES))
        )
        return files_df.repartition(num_partitions, "file_id").mapInArrow(
            partial(_read_file_batches, root), MEDIA_FILE_SCHEMA
        )


def image_folder(
    spark: SparkSession, path: str, user_id: str | None = DEFAULT_USER_ID
) -> MediaFolder:
    """Return an image folder source. Raise ``FileNotFoundError`` if the folder is missing."""
    if not StoragePath(spark, path).is_folder():
        raise FileNotFoundError(f"There is no image folder at {path}")
    return MediaFolder(spark, path, VISION.name, user_id)


def audio_folder(
    spark: SparkSession, path: str, user_id: str | None = DEFAULT_USER_ID
) -> MediaFolder:
    """Return an audio folder source. The folder doesn't have to exist yet."""
    return MediaFolder(spark, path, AUDIO.name, user_id)


def media_folders(
    spark: SparkSession,
    image_dir: str | None,
    audio_dir: str | None,
    user_id: str | None = None,
) -> list[MediaFolder]:
    """Return a source for each folder provided. By default, each has one subfolder per user."""
    sources = ((image_folder, image_dir), (audio_folder, audio_dir))
    return [factory(spark, path, user_id) for factory, path in sources if path]


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(root)
    for folder in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
        if entries := filesystem.get_file_info(
            fs.FileSelector(f"{path}/{folder}", allow_not_found=True)
        ):
            yield pa.record_batch(
                {
                    "folder": [folder] * len(entries),
                    "name": [entry.base_name for entry in entries],
                    "is_file": [entry.is_file for entry in entries],
                    "size": [entry.size or 0 for entry in entries],
                    "modified_at": pa.array(
                        [e.mtime for e in entries], pa.timestamp("us", "UTC")
                    ),
                }
            )


def _read_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(root)
    for batch in batches:
        metadata = batch.select(
            ["file_id", "user_id", "modality", "file_path", "modified_at"]
        )
        relative_paths = zip(
            batch["folder"].to_pylist(), batch["file_path"].to_pylist()
        )
        contents, buffered_bytes = [], 0
        for row_number, path_parts in enumerate(relative_paths, start=1):
            contents.append(
                _read_file_bytes(
                    filesystem, "/".join(filter(None, (path, *path_parts)))
                )
            )
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                rows = metadata[row_number - len(contents) : row_number]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None
