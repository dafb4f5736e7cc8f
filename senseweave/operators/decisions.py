"""Notification decisions: inference, rate limiting, reporting and auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.json import to_json_text
from senseweave.functions.time import MINUTE, parse_event_time
from senseweave.inference.models import Model
from senseweave.inference.tasks import DECIDE
from senseweave.operators import replies
from senseweave.operators.situations import FEATURES, decision_request
from senseweave.primitives.joins import with_group_totals
from senseweave.primitives.ordered import OrderedGroups, latest
from senseweave.primitives.timer import find_timer_expirations
from senseweave.sources.storage import checkpoint

COOLDOWN_SECONDS = 10 * MINUTE
DIGEST_COLUMN = "features_digest"


def decide(flat_situations: DataFrame, model: Model) -> DataFrame:
    """Run the model on each flattened situation, adding the decision fields or an ``error``.

    ``features_digest`` is a hash of the input features, so they can be compared without carrying
    them through the join with recorded responses. Spark computes it only if it is read.
    """
    request = to_json_text(decision_request())
    with_digest = flat_situations.withColumn(DIGEST_COLUMN, _features_digest())
    responses = model.ask(with_digest, DECIDE, "situation_id", request)
    return replies.with_upstream_errors(replies.validate_decisions(responses))


def select_notifications(decisions: DataFrame) -> DataFrame:
    """Return the decisions that require notifying the user."""
    return decisions.filter("should_act AND decision IN ('notify', 'notify_urgent')")


def apply_cooldown(
    decisions: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Suppress notifications during the cooldown after the user's last sent one of the same type.

    Urgent notifications are always sent. Only the first notification in a given second can end a
    cooldown, so the sequential step runs on one row per second regardless of notification volume.
    """
    keys = ["user_id", "action_type"]
    candidates = checkpoint(
        _filter_valid_timed_decisions(select_notifications(decisions)).selectExpr(
            "situation_id", *keys, "decided_at", "decision = 'notify_urgent' AS urgent"
        )
    )
    per_second = candidates.groupBy(
        *keys, F.unix_seconds("decided_at").alias("second")
    ).agg(F.min("situation_id").alias("situation_id"), F.max("urgent").alias("forced"))
    due = per_second.join(
        find_timer_expirations(per_second, keys, cooldown_seconds), [*keys, "second"]
    )
    due = due.selectExpr("situation_id", "true AS due")

    is_sent = F.expr("urgent OR due IS NOT NULL")
    throttled = (
        OrderedGroups.of(candidates, keys, ["decided_at", "situation_id"])
        .transform(
            lambda df: df.join(due, "situation_id", "left").withColumn("sent", is_sent)
        )
        .scan(last_sent=latest(F.expr("if(sent, situation_id, NULL)")))
    )
    return throttled.result().selectExpr(
        "situation_id",
        *keys,
        "decided_at",
        "sent",
        "if(sent, NULL, last_sent) AS suppressed_by",
    )


def build_daily_report(decisions: DataFrame) -> DataFrame:
    """Count valid decisions by day and action type, with ``ALL`` rows for the totals."""
    with_day = _filter_valid_timed_decisions(decisions).withColumn(
        "report_day", F.substring("timestamp_end", 1, 10)
    )
    # Pre-aggregate by user so the cube's fourfold expansion isn't applied to the raw rows.
    per_user = with_day.groupBy("report_day", "action_type", "user_id").agg(
        F.count("*").alias("decisions"),
        F.count_if("should_act").alias("acted"),
        F.expr("count_if(decision = 'notify_urgent') AS urgent"),
        F.sum("confidence").alias("confidence"),
    )
    totals = per_user.cube("report_day", "action_type").agg(
        *(F.sum(name).alias(name) for name in ("decisions", "acted", "urgent")),
        F.count_distinct("user_id").alias("users"),
        F.expr("sum(confidence) / sum(decisions) AS mean_confidence"),
    )
    return totals.fillna("ALL", ["report_day", "action_type"])


def find_inconsistencies(decisions: DataFrame) -> DataFrame:
    """Find valid decisions that contradict themselves or others with identical features."""
    if DIGEST_COLUMN not in decisions.columns:
        decisions = decisions.withColumn(DIGEST_COLUMN, _features_digest())
    valid_decisions = checkpoint(
        decisions.filter("error IS NULL").selectExpr(
            "situation_id",
            DIGEST_COLUMN,
            "concat_ws(' ', should_act, decision, action_type, priority) AS outcome",
            "should_act = (decision = 'ignore') OR should_act = (action_type = 'none') "
            "AS contradictory",
        )
    )
    with_totals = with_group_totals(
        # The totals grow with the data; never broadcast them.
        valid_decisions.hint("merge"),
        [DIGEST_COLUMN],
        ["situation_id"],
        group_size=F.count("*"),
        # Validation allows at most 72 distinct outcomes, so the set stays small.
        outcomes=F.size(F.collect_set("outcome")).cast("bigint"),
        any_contradictory=F.bool_or("contradictory"),
    )
    # This filter uses only the totals, so it runs before the shuffle that joins them to the rows.
    candidates = with_totals.filter("any_contradictory OR outcomes > 1")
    return candidates.filter("contradictory OR outcomes > 1").select(
        "situation_id", "contradictory", "group_size", "outcomes"
    )


def _features_digest() -> Column:
    """Hash the features with SHA-256, matching ``groupBy`` equality (bytewise for strings)."""
    # Adding zero normalizes -0.0 to 0.0, since the two compare equal.
    values = (
        F.col(name) + 0 if name.endswith("confidence") else F.col(name)
        for name in FEATURES
    )
    encoded = F.array(*(value.cast("string").cast("binary") for value in values))
    return F.unhex(F.sha2(F.to_json(encoded), 256))


def _filter_valid_timed_decisions(decisions: DataFrame) -> DataFrame:
    with_timestamp = decisions.withColumn(
        "decided_at", parse_event_time("timestamp_end")
    )
    return with_timestamp.filter("error IS NULL AND decided_at IS NOT NULL")
