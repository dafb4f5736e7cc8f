"""Health metrics for sensor feeds and model calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.columns import (
    with_columns_evaluated_once,
    first_failed_check,
    last_non_null,
)
from senseweave.functions.time import (
    HOUR,
    bucket_floor,
    bucket_start_second,
    seconds_between,
    utc_date,
)
from senseweave.inference import tasks
from senseweave.operators import replies, summaries
from senseweave.operators.media import accepted_files
from senseweave.primitives.ordered import OrderedGroups, max_before
from senseweave.schemas import BUCKET_SECONDS, LATENESS_SECONDS, VISION

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 1000
# HyperLogLog sketches with 2**15 registers have a 0.6% standard error and use at most 32 KB.
SKETCH_LOG_REGISTERS = 15
HTTP_TOO_MANY_REQUESTS = 429

_IMAGE_TASKS = [tasks.DESCRIBE.name, tasks.JUDGE_IMAGE.name]
_CLIP_TASKS = [tasks.TRANSCRIBE.name, tasks.SUMMARIZE.name, tasks.JUDGE_TRANSCRIPT.name]


def late_events(
    events: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Find events that arrived after the per-topic watermark had closed their bucket."""
    event_times = events.select(
        "message_id", "topic", "user_id", F.unix_seconds("event_time").alias("second")
    )
    by_topic = OrderedGroups.of(event_times, ["topic"], ["message_id"])
    watermark = F.col("newest") - lateness_seconds
    missed_by = watermark - (bucket_floor("second", bucket_seconds) + bucket_seconds)
    late_events = (
        by_topic.scan(newest=max_before("second")).result().filter(missed_by >= 0)
    )
    return late_events.select(
        "message_id",
        "topic",
        "user_id",
        F.timestamp_seconds("second").alias("event_time"),
        F.timestamp_seconds(watermark).alias("watermark_at"),
        missed_by.alias("missed_by_seconds"),
    )


def estimate_arrival_lag(events: DataFrame) -> DataFrame:
    """Estimate quantiles of capture-to-arrival lag in seconds, per topic and hour."""
    lag = seconds_between("event_time", "arrived_at")
    hour = F.timestamp_seconds(bucket_start_second("arrived_at", HOUR)).alias(
        "hour_start"
    )
    hourly_stats = events.groupBy("topic", hour).agg(
        F.count("*").alias("events"),
        F.percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY).alias(
            "lags"
        ),
    )
    quantiles = (f"lags[{index}] AS {name}" for index, name in enumerate(LAG_QUANTILES))
    return hourly_stats.selectExpr("topic", "hour_start", "events", *quantiles)


def build_activity_sketches(events: DataFrame) -> DataFrame:
    """Count events and build mergeable HLL sketches of users and contexts per topic and day."""
    day = utc_date(F.unix_seconds("event_time")).alias("event_day")
    context_hash = F.xxhash64("user_id", bucket_start_second("event_time"))
    return events.groupBy("topic", day).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", SKETCH_LOG_REGISTERS).alias("users"),
        F.hll_sketch_agg(context_hash, SKETCH_LOG_REGISTERS).alias("contexts"),
    )


def estimate_activity_totals(sketches: DataFrame) -> DataFrame:
    """Estimate activity totals from :func:`build_activity_sketches`.

    The ``ALL`` rollup rows merge sketches, so users and contexts are not double-counted.
    """
    daily_sketches = sketches.withColumn("event_day", F.col("event_day").cast("string"))
    totals = daily_sketches.cube("topic", "event_day").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("contexts")).alias("contexts"),
    )
    return totals.fillna("ALL", ["topic", "event_day"])


def find_pending_calls(
    files: DataFrame, situations: DataFrame, calls: DataFrame
) -> DataFrame:
    """Find required model calls that have no usable reply yet, each with the reason."""
    required_tasks = F.when(
        F.col("modality") == VISION.name, F.lit(_IMAGE_TASKS)
    ).otherwise(F.lit(_CLIP_TASKS))
    non_empty_files = accepted_files(files).filter("length(content) > 0")
    required_calls = non_empty_files.select(
        F.explode(required_tasks).alias("task"), F.col("file_id").alias("subject_id")
    )
    required_calls = required_calls.union(
        situations.select(F.lit(tasks.DECIDE.name), "situation_id").distinct()
    )

    join_key = ["task", "subject_id"]
    history = (
        _deduplicate_and_validate_calls(calls)
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("attempts"),
            F.max("requested_at").alias("last_attempt_at"),
            last_non_null("usable", "reply_id").alias("usable"),
        )
    )
    reason = first_failed_check(
        {
            "never_called": F.isnull("attempts"),
            "call_failed": F.isnull("usable"),
            "bad_reply": ~F.col("usable"),
        }
    )
    call_statuses = required_calls.join(history, join_key, "left").select(
        *join_key,
        reason.alias("reason"),
        F.zeroifnull("attempts").alias("attempts"),
        "last_attempt_at",
    )
    return call_statuses.filter("reason IS NOT NULL")


def compute_call_health(calls: DataFrame) -> DataFrame:
    """Compute daily call volume, failure counts and exact latency percentiles per task.

    Calls are pre-aggregated into a histogram with one row per millisecond of latency, so the cost
    of ranking a day's latencies does not grow with call volume.
    """
    group_key = ["task", "call_date"]
    count_conditions = {
        "calls": "true",
        "failed": "usable IS NULL",
        "throttled": f"http_status = {HTTP_TOO_MANY_REQUESTS}",
        "unusable": "NOT usable",
    }
    histogram = (
        _deduplicate_and_validate_calls(calls)
        .withColumn("call_date", utc_date(F.unix_seconds("requested_at")))
        .groupBy(*group_key, "latency_ms")
        .agg(
            F.count("latency_ms").alias("timed"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    daily_window = Window.partitionBy(*group_key)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("timed").over(daily_window.orderBy("latency_ms")),
            "all_timed": F.sum("timed").over(daily_window),
        }
    )

    def percentile(percent: int) -> Column:
        rank_condition = f"rank * 100 >= all_timed * {percent}"
        return F.expr(
            f"min(latency_ms) FILTER (WHERE {rank_condition}) AS p{percent}_ms"
        )

    sums = (F.sum(name).alias(name) for name in count_conditions)
    return ranked.groupBy(*group_key).agg(*sums, percentile(50), percentile(95))


def _deduplicate_and_validate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and replace ``body`` with a ``usable`` flag, null for failed calls.

    Each body is validated with its task's checks. Plain text, such as a transcript, is not checked.
    """
    task = F.col("task")
    summary_error = summaries.summary_error(task, summaries.reported_confidence())
    checks = [
        (task.isin(*summaries.SUMMARY_TASKS), summaries.SUMMARY_KEYS, summary_error),
        (task == tasks.JUDGE_IMAGE.name, replies.ALERT_FIELDS, replies.alert_error()),
        (task == tasks.DECIDE.name, replies.DECISION_FIELDS, replies.decision_error()),
    ]
    validated = calls.withColumn("usable", F.when(F.isnotnull("body"), True))
    for matches_task, fields, error in checks:
        parsed = with_columns_evaluated_once(
            validated, reply=F.when(matches_task, replies.parse_body(fields))
        )
        usable = F.when(matches_task & F.col("usable"), F.isnull(error)).otherwise(
            F.col("usable")
        )
        validated = parsed.withColumn("usable", usable).drop("reply")
    return validated.drop("body").distinct()
