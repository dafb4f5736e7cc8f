"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from senseweave.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from senseweave.sources.storage import StoragePath

BATCH_BYTES_SETTING = "spark.senseweave.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 1024**3
_MAX_FILE_AGE = "36500d"
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting only the columns in its declared schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema.names)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists under ``data_dir``."""
    return StoragePath(spark, table_path(data_dir, name)).exists()


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read past calendar entries, plus upcoming entries if that table exists."""
    entries = read_table(spark, data_dir, "calendar_entries")
    if has_table(spark, data_dir, "upcoming_entries"):
        return entries.union(read_table(spark, data_dir, "upcoming_entries"))
    return entries


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, repartitioning a small file as parsing costs far more than reading."""
    path = table_path(data_dir, "topic_messages")
    return repartition_small_file(read_table(spark, data_dir, "topic_messages"), path)


def stream_messages(
    spark: SparkSession, data_dir: str, split_backlog: bool = True
) -> DataFrame:
    """Streaming version of :func:`read_messages`."""
    path = table_path(data_dir, "topic_messages")
    return repartition_small_file(
        stream_parquet(spark, path, MESSAGE_SCHEMA, split_backlog), path
    )


def repartition_small_file(messages: DataFrame, path: str) -> DataFrame:
    """Repartition messages if ``path`` is a single file too small to use half of the cores."""
    spark = messages.sparkSession
    size = StoragePath(spark, path).file_size()
    cores = spark.sparkContext.defaultParallelism
    if size is None or size / _MIN_SPLIT_BYTES >= cores / 2:
        return messages
    return messages.repartition(cores, "message_id")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def file_stream(spark: SparkSession, split_backlog: bool = True) -> DataStreamReader:
    """Return a reader for all new files, including those Spark would normally skip as too old.

    A backlog is processed in micro-batches of ``spark.senseweave.maxBytesPerTrigger``, oldest files
    first. Disable ``split_backlog`` if row order matters and modification times don't reflect it.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return reader.option("maxBytesPerTrigger", max_bytes) if split_backlog else reader


def stream_parquet(
    spark: SparkSession, path: str, schema: str, split_backlog: bool = True
) -> DataFrame:
    """Stream a Parquet file, or all Parquet files under a directory, using :func:`file_stream`."""
    columns = StructType.fromDDL(schema).names
    # Only subdirectories named after a table column are partitions; others may be transient.
    partition_dirs = StoragePath(spark, f"{path}/{{{','.join(columns)}}}=*").matches()
    if StoragePath(spark, path).file_size() is not None:
        # The file source requires a directory unless the path is a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    reader = file_stream(spark, split_backlog).option(
        "recursiveFileLookup", not partition_dirs
    )
    return reader.schema(schema).parquet(path).selectExpr(*columns)
