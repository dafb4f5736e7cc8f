"""Batch jobs that build, store and inspect contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from senseweave.functions.time import MINUTE
from senseweave.operators import contexts, fusion
from senseweave.operators.messages import decode_events, get_rejected_messages
from senseweave.schemas import BUCKET_SECONDS
from senseweave.session import run_concurrently
from senseweave.sources.context_table import DATE, FEW_DATES_THRESHOLD, ContextTable
from senseweave.sources.sinks import append_run
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import read_messages, read_table


def fuse_contexts(
    spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Fuse vision, audio and location events into one context per user and time bucket."""
    events_df = decode_events(read_messages(spark, data_dir))
    return fusion.build_contexts(events_df, bucket_seconds)


def backfill_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild contexts from the message log, overwriting only the date partitions it covers."""
    folder = output_folder(spark, output_dir, "backfill_contexts")
    contexts_df = contexts.with_context_date(fuse_contexts(spark, data_dir))
    rejected_df = get_rejected_messages(read_messages(spark, data_dir))
    return _write_contexts_and_rejects(contexts_df, rejected_df, folder)


def compact_context_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the update log into a table of each context's latest version."""
    folder = output_folder(spark, output_dir, "compact_context_updates")
    updates_df = read_table(spark, data_dir, "context_updates")
    contexts_df = contexts.with_context_date(contexts.compact_updates(updates_df))
    return _write_contexts_and_rejects(
        contexts_df, contexts.find_malformed_updates(updates_df), folder
    ).drop(DATE)


def merge_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert contexts from new and late messages into the context table, filling in missing data.

    If the target table doesn't exist yet, it is first seeded from the update log.
    """
    folder = output_folder(spark, output_dir, "merge_contexts")
    table = ContextTable(spark, f"{folder}/contexts", FEW_DATES_THRESHOLD)
    if not table.exists():
        updates_df = read_table(spark, data_dir, "context_updates")
        seed_df = contexts.current_contexts(
            updates_df, "created_at", *contexts.SECTION_NAMES
        )
        table.replace_dates(contexts.with_context_date(seed_df.drop("second")))
    incoming_df = contexts.with_context_date(fuse_contexts(spark, data_dir))
    merged_df = table.merge(
        incoming_df, lambda *dfs: contexts.with_context_date(contexts.fill_from(*dfs))
    )
    return merged_df.drop(DATE)


def fuse_most_confident(
    spark: SparkSession, data_dir: str, bucket_seconds: int = MINUTE
) -> DataFrame:
    """Fuse contexts from each modality's top-ranked event, so each section comes from one event."""
    events_df = decode_events(read_messages(spark, data_dir))
    return fusion.fuse_best_events(events_df, bucket_seconds)


def fusion_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets where a feed's events conflict, and where the fused record matches no event."""
    return fusion.find_conflicts(decode_events(read_messages(spark, data_dir)))


def carry_forward_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing vision, audio or location sections, looking back at most one minute."""
    return contexts.forward_fill_sections(
        read_table(spark, data_dir, "context_updates")
    )


def modality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report context completeness and model confidence per user and day."""
    return contexts.compute_daily_coverage(
        read_table(spark, data_dir, "context_updates")
    )


def _write_contexts_and_rejects(
    contexts_df: DataFrame, rejected_df: DataFrame, folder: str
) -> DataFrame:
    spark = contexts_df.sparkSession
    written_df, _ = run_concurrently(
        spark,
        lambda: ContextTable(spark, f"{folder}/contexts").replace_dates(contexts_df),
        lambda: append_run(rejected_df, f"{folder}/quarantine"),
    )
    return written_df
