"""Streaming context builder that fuses the three sensor topics into contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from senseweave.functions.json import to_json_line
from senseweave.functions.time import DAY, bucket_start_second
from senseweave.operators import fusion
from senseweave.operators.contexts import SECTION_NAMES, current_contexts
from senseweave.operators.messages import (
    decode_events,
    get_rejected_messages,
    filter_valid_messages,
)
from senseweave.schemas import (
    BUCKET_SECONDS,
    CONTEXT_SCHEMA,
    CONTEXT_KEY,
    TABLE_SCHEMAS,
)
from senseweave.sources.sinks import SNAPSHOT_EVERY, BatchLog, RevisionTable, append_run
from senseweave.sources.tables import table_path
from senseweave.streaming.runner import StreamJob
from senseweave.streaming.watermark import (
    DEFAULT_WATERMARK,
    Watermark,
    get_last_watermark,
)

FINAL_CONTEXTS = "final_contexts"
_UPDATES_NAME = "contexts"
_FIELDS = ("created_at", *SECTION_NAMES)


class ContextLog:
    """A changelog sink that stores every context version with the ID of the batch that emitted it.

    It uses the ``context_updates`` table layout, so the job directory can serve as a ``data_dir``.
    Batches are also periodically compacted into a table of latest versions, partitioned by day.
    """

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        name = "context_updates"
        day_expr = f"bigint(substring(context_id, 5)) div {DAY}"
        self._log = BatchLog(spark, table_path(job.folder, name), TABLE_SCHEMAS[name])
        self._folded = RevisionTable(
            spark, job.path("latest"), CONTEXT_SCHEMA, CONTEXT_KEY, day_expr
        )

    def append(self, contexts: DataFrame, batch_id: int) -> None:
        """Append a batch's updated contexts, compacting every ``SNAPSHOT_EVERY`` batches."""
        self._log.append(
            contexts.withColumn("update_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        compaction_id, offset = divmod(batch_id, SNAPSHOT_EVERY)
        if offset == SNAPSHOT_EVERY - 1:
            versions = self._log.read(range(batch_id - offset, batch_id + 1))
            self._folded.upsert(_get_latest_contexts(versions), compaction_id)

    def append_and_print(self, contexts: DataFrame, batch_id: int) -> None:
        """Append a batch and print every row as a JSON line, fetching one partition at a time."""
        self.append(contexts, batch_id)
        for (line,) in (
            self._log.read([batch_id]).select(to_json_line("*")).toLocalIterator()
        ):
            print(line)

    def next_update_id(self) -> int:
        """Return the ``update_id`` for the next batch."""
        return self._log.next_batch_id()

    def updates(self) -> DataFrame:
        """Return all versions of all contexts."""
        return self._log.read()

    def latest(self) -> DataFrame:
        """Return each context's latest version, reading only uncompacted batches from the log."""
        num_compactions = self._folded.next_batch_id()
        num_batches = self.next_update_id()
        recent = self._log.read(range(num_compactions * SNAPSHOT_EVERY, num_batches))
        if not num_compactions:
            # Contexts are unique within a batch, so a single batch needs no deduplication.
            return (
                _get_latest_contexts(recent)
                if num_batches > 1
                else recent.drop("update_id")
            )
        compacted = self._folded.read(num_compactions).withColumn(
            "update_id", F.lit(-1)
        )
        return _get_latest_contexts(recent.unionByName(compacted))


def start_context_updates(
    messages: DataFrame,
    job: StreamJob,
    bucket_seconds: int = BUCKET_SECONDS,
    user_id: str | None = None,
    watermark: Watermark | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Start a query that emits a context whenever its bucket receives new events.

    Updates are written to the :class:`ContextLog` and also printed if ``console`` is set. If given,
    ``user_id`` overrides all message keys. Without a ``watermark``, arbitrarily late events are
    included, at the cost of unbounded state.
    """
    messages = _override_user_id(messages, user_id)
    if watermark:
        fused = watermark.fuse(messages, job, _UPDATES_NAME, bucket_seconds)
        contexts = fusion.assemble_contexts(fused.drop("events"))
    else:
        contexts = fusion.build_contexts(decode_events(messages), bucket_seconds)
    log = ContextLog(messages.sparkSession, job)
    write_batch = log.append_and_print if console else log.append
    return job.each_batch(_UPDATES_NAME, contexts, write_batch, mode="update")


def start_quarantine(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a query that appends rejected messages to the ``quarantine`` table."""
    return job.append_to_table("quarantine", get_rejected_messages(messages))


def start_final_contexts(
    messages: DataFrame,
    job: StreamJob,
    bucket_seconds: int = BUCKET_SECONDS,
    user_id: str | None = None,
    watermark: Watermark = DEFAULT_WATERMARK,
) -> StreamingQuery:
    """Append each context once, when the watermark closes its bucket, and evict its state."""
    fused = watermark.fuse(
        _override_user_id(messages, user_id), job, FINAL_CONTEXTS, bucket_seconds
    )
    return job.append_to_table(FINAL_CONTEXTS, fusion.assemble_contexts(fused))


def read_final_contexts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the finalized contexts, each with its source event count in ``events``."""
    return spark.read.schema(f"{CONTEXT_SCHEMA}, events BIGINT").parquet(
        job.path(FINAL_CONTEXTS)
    )


def report_dropped_events(
    messages: DataFrame,
    job: StreamJob,
    query: StreamingQuery,
    bucket_seconds: int = BUCKET_SECONDS,
) -> None:
    """Append to ``dropped_events`` the number of events in closed buckets that were never fused.

    Spark's own metric counts late rows after aggregation, so it undercounts. ``query`` must have
    terminated after consuming ``messages``. If it ran no batches, no new report is written.
    """
    watermark = get_last_watermark(query)
    if watermark is None:
        return
    bucket_end = bucket_start_second("event_time", bucket_seconds) + bucket_seconds
    closed_events = filter_valid_messages(messages).filter(
        bucket_end <= F.unix_seconds(watermark)
    )
    fused = read_final_contexts(messages.sparkSession, job)
    signed_counts = closed_events.selectExpr("1L AS events").union(
        fused.selectExpr("-events")
    )
    report = signed_counts.agg(
        watermark, F.zeroifnull(F.sum("events")).alias("dropped_events")
    )
    append_run(report, job.path("dropped_events"))


def _override_user_id(messages: DataFrame, user_id: str | None) -> DataFrame:
    return (
        messages if user_id is None else messages.withColumn("user_id", F.lit(user_id))
    )


def _get_latest_contexts(versions: DataFrame) -> DataFrame:
    return current_contexts(versions, *_FIELDS).select(
        "context_id", "user_id", *_FIELDS
    )
