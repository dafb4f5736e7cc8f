"""Rule-based child-safety hazard detection, sessionization and escalation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.geo import has_valid_coordinates
from senseweave.functions.numbers import urgency_name, urgency_rank
from senseweave.functions.time import MINUTE, context_id
from senseweave.operators.contexts import current_contexts
from senseweave.operators.cues import AUDIO_FIELDS, VISION_FIELDS
from senseweave.operators.rules import RuleMatcher, audio_texts, seen
from senseweave.primitives.asof import as_of_join
from senseweave.primitives.timeline import merge_spans, with_range_aggregates
from senseweave.schemas import BUCKET_SECONDS, CONTEXT_KEY, NO_DANGER, NO_AUDIO_CONTEXT

RULE_COLUMNS = ("rule_id", "modality", "hazard", "urgency", "escalate")

EPISODE_GAP_SECONDS = 60
FOLLOW_UP_SECONDS = 30
CORROBORATION_SECONDS = 30
MAX_POSITION_AGE_SECONDS = 15 * MINUTE


def build_hazard_rules(hazard_rules: DataFrame) -> RuleMatcher:
    """Build a matcher from the rules with a known urgency, adding the urgency ``rank``."""
    return RuleMatcher(
        hazard_rules.withColumn("rank", urgency_rank("urgency")).filter("rank > 0")
    )


def detections(updates: DataFrame, hazard_rules: DataFrame) -> DataFrame:
    """Return a row per current context and matched rule, with ``second`` and urgency ``rank``."""
    contexts = current_contexts(updates, *AUDIO_FIELDS, *VISION_FIELDS)
    columns = [*RULE_COLUMNS, "rank"]
    matched = build_hazard_rules(hazard_rules).explode(
        contexts, CONTEXT_KEY, audio_texts() | seen(), columns
    )
    return matched.select(*CONTEXT_KEY, "second", *columns)


def select_top_alerts(updates: DataFrame, hazard_rules: DataFrame) -> DataFrame:
    """Return the most urgent hazard for each current context, or a no-danger record."""
    confidences = (
        "audio.confidence AS audio_confidence",
        "vision.confidence AS vision_confidence",
    )
    contexts = current_contexts(updates, *AUDIO_FIELDS, *VISION_FIELDS, *confidences)
    matched = build_hazard_rules(hazard_rules).attach(
        contexts, CONTEXT_KEY, audio_texts() | seen()
    )
    top_rule_sql = "array_min(transform(rules, rule -> (-rule.rank, rule.rule_id, rule AS rule))).rule"

    def select_by_modality(audio_col: str, vision_col: str) -> str:
        return f"CASE top.modality WHEN 'audio' THEN {audio_col} WHEN 'vision' THEN {vision_col} END"

    return matched.withColumn("top", F.expr(top_rule_sql)).selectExpr(
        *CONTEXT_KEY,
        "top IS NOT NULL AS alert",
        "top.urgency",
        "top.hazard",
        f"{select_by_modality('transcript', 'scene_description')} AS evidence",
        "top.recommended_action",
        f"if(top IS NULL, '{NO_DANGER}', NULL) AS status",
        f"{select_by_modality('audio_confidence', 'vision_confidence')} AS confidence",
        "array_contains(rules.escalate, true) AS escalate",
    )


def sessionize_detections(
    detected: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize detections into episodes per user and hazard. Repeated distress is escalated."""
    contexts = detected.groupBy(*CONTEXT_KEY, "hazard").agg(
        F.min("second").alias("first_second"),
        F.min("second").alias("last_second"),
        F.lit(1).alias("contexts"),
        F.max("rank").alias("rank"),
        F.max("escalate").alias("escalate"),
    )
    episodes = merge_spans(
        contexts,
        ["user_id", "hazard"],
        gap_seconds,
        contexts=F.sum,
        rank=F.max,
        escalate=F.max,
    )
    return episodes.select(
        "user_id",
        "hazard",
        F.timestamp_seconds("first_second").alias("started_at"),
        F.timestamp_seconds(F.col("last_second") + BUCKET_SECONDS).alias("ended_at"),
        "contexts",
        urgency_name("rank").alias("peak_urgency"),
        F.expr("escalate OR (hazard = 'distress' AND contexts > 1) AS escalate"),
    )


def find_escalated_impacts(
    updates: DataFrame, hazard_rules: DataFrame, within_seconds: int = FOLLOW_UP_SECONDS
) -> DataFrame:
    """Find loud impacts followed by distress or silence at most ``within_seconds`` later."""
    matcher = build_hazard_rules(
        hazard_rules.filter("hazard IN ('impact', 'distress')")
    )
    matched = matcher.attach(
        current_contexts(updates, *AUDIO_FIELDS), CONTEXT_KEY, audio_texts()
    )
    audio_events = matched.select(
        *CONTEXT_KEY,
        "second",
        F.array_contains("rules.hazard", "impact").alias("impact"),
        F.when(F.array_contains("rules.hazard", "distress"), "distress")
        .when(F.col("transcript") == NO_AUDIO_CONTEXT, "silence")
        .alias("aftermath"),
    ).filter("impact OR aftermath IS NOT NULL")
    first_follow_up = F.expr(
        "min(if(aftermath IS NOT NULL, struct(second, aftermath), NULL))"
    )
    with_follow_up = with_range_aggregates(
        audio_events, ["user_id"], 1, within_seconds, next=first_follow_up
    )
    return with_follow_up.filter("impact AND next IS NOT NULL").select(
        *CONTEXT_KEY,
        context_id("next.second").alias("follow_context_id"),
        F.expr("next.aftermath AS followed_by"),
        F.expr("next.second - second AS delay_seconds"),
    )


def find_corroborated_hazards(
    detected: DataFrame, within_seconds: int = CORROBORATION_SECONDS
) -> DataFrame:
    """Match each audio detection to the nearest vision detection of the same hazard.

    Detections with no match at most ``within_seconds`` away are dropped.
    """
    contexts = detected.groupBy(*CONTEXT_KEY, "second", "hazard").agg(
        F.expr("max(rank) FILTER (WHERE modality = 'audio') AS heard_rank"),
        F.expr("max(rank) FILTER (WHERE modality = 'vision') AS seen_rank"),
    )
    vision_detections = F.expr(
        "collect_list(if(seen_rank > 0, struct(second AS at, seen_rank), NULL))"
    )
    with_vision = with_range_aggregates(
        contexts,
        ["user_id", "hazard"],
        -within_seconds,
        within_seconds,
        sightings=vision_detections,
    )
    nearest = F.expr(
        "array_min(transform(sightings, s -> (abs(s.at - second), s AS s))).s"
    )
    corroborated = with_vision.filter(
        "heard_rank > 0 AND size(sightings) > 0"
    ).withColumn("nearest", nearest)
    return corroborated.select(
        *CONTEXT_KEY,
        "hazard",
        context_id("nearest.at").alias("vision_context_id"),
        F.expr("nearest.at - second AS offset_seconds"),
        urgency_name(F.greatest("heard_rank", "nearest.seen_rank")).alias("urgency"),
    )


def locate_alerts(
    alerts: DataFrame, fixes: DataFrame, within_seconds: int = MAX_POSITION_AGE_SECONDS
) -> DataFrame:
    """Add the user's latest valid position as of each file's ``alerted_at``, unless it is stale."""
    located = as_of_join(
        alerts,
        fixes.filter(has_valid_coordinates()).drop("zone_type"),
        ["user_id"],
        row_time="alerted_at",
        row_id="file_id",
        fact_time="captured_at",
        fact_id="fix_id",
        name="fix",
        within_seconds=within_seconds,
    )
    return located.select(
        *alerts.columns,
        "fix.fix_id",
        "fix.latitude",
        "fix.longitude",
        "fix.place_label",
    )


def compute_urgency_agreement(
    verdicts: DataFrame, descriptions: DataFrame, hazard_rules: DataFrame
) -> DataFrame:
    """Count files by safety-model urgency and rule-based urgency for each modality."""
    valid_descriptions = descriptions.filter("error IS NULL").select(
        "file_id", "summary", "items"
    )
    files = (
        verdicts.filter("error IS NULL")
        .select("file_id", "modality", "urgency", "transcript")
        .join(valid_descriptions, "file_id", "left")
        .filter("transcript IS NOT NULL OR summary IS NOT NULL")
    )
    matched = build_hazard_rules(hazard_rules).attach(
        files, ["file_id"], audio_texts() | seen("summary", "items")
    )
    no_urgency = F.lit("NONE")
    counts = matched.groupBy(
        "modality",
        F.coalesce("urgency", no_urgency).alias("model_urgency"),
        F.coalesce(urgency_name(F.array_max("rules.rank")), no_urgency).alias(
            "rule_urgency"
        ),
    ).agg(F.count("*").alias("files"))
    modality_total = F.sum("files").over(Window.partitionBy("modality"))
    return counts.withColumn("share", F.col("files") / modality_total)
