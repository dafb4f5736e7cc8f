"""Detect meetings, generate their minutes and compute daily time spent in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.json import to_json_line
from senseweave.functions.text import clean_string_list, is_filled, item_set
from senseweave.functions.time import HOUR, context_id
from senseweave.inference.models import Model
from senseweave.inference.tasks import TAKE_MINUTES
from senseweave.operators import replies
from senseweave.operators.contexts import (
    context_subject,
    current_contexts,
    with_context_date,
)
from senseweave.operators.cues import AUDIO_FIELDS, MEETING, VISION_FIELDS, flag_cue
from senseweave.operators.rules import audio_texts, seen
from senseweave.primitives.ordered import OrderedGroups, latest
from senseweave.primitives.timeline import span_cell
from senseweave.schemas import BUCKET_SECONDS, NO_AUDIO_CONTEXT
from senseweave.sources.storage import checkpoint

GAP_SECONDS = 120
MIN_CONTEXTS = 4
TOP_KEYWORDS = 5

_MINUTES_FIELDS = {"summary": "string", "decisions": "array", "action_items": "array"}


def detect_meetings(
    updates: DataFrame,
    cue_terms: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    min_contexts: int = MIN_CONTEXTS,
    top_keywords: int = TOP_KEYWORDS,
) -> DataFrame:
    """Sessionize contexts with the meeting cue, and list each session's most frequent keywords."""
    meeting_contexts = checkpoint(
        _flag_meeting_contexts(updates, cue_terms, "audio.keywords")
        .filter("has_cue")
        .select("user_id", "second", item_set("keywords").alias("keywords"))
    )
    sessionized = (
        OrderedGroups.of(meeting_contexts, ["user_id"], ["second"])
        .scan(before=latest("second", inclusive=False))
        .scan(
            start=latest(F.expr(f"if(second - before <= {gap_seconds}, NULL, second)"))
        )
        .with_totals(["start"], contexts=F.count("*"), last_second=F.max("second"))
        .result()
    )
    session_key = ["user_id", "start", "last_second", "contexts"]
    by_mentions = Window.partitionBy(*session_key).orderBy(
        F.desc("mentions"), "keyword"
    )
    ranked = (
        sessionized.filter(F.col("contexts") >= min_contexts)
        .withColumn("keyword", F.explode_outer("keywords"))
        .groupBy(*session_key, "keyword")
        .agg(F.count("keyword").alias("mentions"))
        .withColumn("rank", F.row_number().over(by_mentions))
        .filter(F.col("rank") <= top_keywords)
    )
    sorted_keywords = F.expr("sort_array(collect_list((rank, keyword))) AS top")
    meetings = ranked.groupBy(*session_key).agg(sorted_keywords)
    return meetings.selectExpr(
        "user_id",
        "timestamp_seconds(start) AS started_at",
        f"timestamp_seconds(last_second + {BUCKET_SECONDS}) AS ended_at",
        "contexts",
        "array_compact(top.keyword) AS top_keywords",
    )


def generate_minutes(
    meetings: DataFrame, updates: DataFrame, model: Model, part_seconds: int = HOUR
) -> DataFrame:
    """Generate a summary, decisions and action items for each meeting from :func:`detect_meetings`.

    The model receives all of the meeting's transcripts in time order. Long meetings are split into
    ``parts`` of ``part_seconds`` to bound the request size, and the results are merged in order.
    ``error`` is the error of the first failed part, or ``no_speech`` if there are no transcripts.
    """
    meetings = checkpoint(meetings)
    meeting_key = ["user_id", "started_at", "ended_at"]
    first_second = F.unix_seconds("started_at")
    last_second = F.unix_seconds("ended_at") - 1
    time_bins = F.sequence(
        span_cell(first_second, GAP_SECONDS),
        span_cell(last_second, GAP_SECONDS),
        F.lit(GAP_SECONDS + 1),
    )
    binned_meetings = meetings.withColumn("cell", F.explode(time_bins))
    transcripts = (
        current_contexts(updates, *AUDIO_FIELDS)
        .filter(is_filled("transcript") & (F.col("transcript") != NO_AUDIO_CONTEXT))
        .select("user_id", "second", "transcript", span_cell("second", GAP_SECONDS))
    )
    part_index = F.floor((F.col("second") - first_second) / part_seconds).alias("part")
    parts = (
        binned_meetings.join(transcripts, ["user_id", "cell"])
        .filter(F.col("second").between(first_second, last_second))
        .groupBy(*meeting_key, "top_keywords", part_index)
        .agg(
            F.expr(
                "sort_array(collect_list((second, transcript))).transcript AS lines"
            ),
            F.min("second").alias("opening"),
        )
        .withColumn("part_id", context_subject(context_id("opening")))
    )
    request = to_json_line(F.col("top_keywords").alias("keywords"), "lines")
    responses = model.ask(parts, TAKE_MINUTES, "part_id", request)
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", *_MINUTES_FIELDS, "error"))
    )
    by_meeting = replies.validate_fields(responses, _MINUTES_FIELDS).groupBy(
        *meeting_key
    )

    def merge_distinct_items(name: str) -> Column:
        items = clean_string_list(F.flatten(F.array_compact(f"minuted.{name}")))
        return F.array_distinct(items).alias(name)

    return meetings.join(
        by_meeting.agg(sorted_parts.alias("minuted")), meeting_key, "left"
    ).select(
        *meeting_key,
        F.expr("coalesce(array_size(minuted), 0) AS parts"),
        F.expr("nullif(array_join(minuted.summary, ' '), '') AS summary"),
        merge_distinct_items("decisions"),
        merge_distinct_items("action_items"),
        F.expr(
            "if(minuted IS NULL, 'no_speech', get(array_compact(minuted.error), 0)) AS error"
        ),
    )


def compute_daily_time_budget(updates: DataFrame, cue_terms: DataFrame) -> DataFrame:
    """Compute device wear time and meeting time, in seconds, per user, day and zone."""
    zone_sql = "coalesce(location.zone_type, 'unknown') AS zone_type"
    contexts = with_context_date(_flag_meeting_contexts(updates, cue_terms, zone_sql))
    zone_totals = contexts.groupBy("user_id", "context_date", "zone_type").agg(
        (F.count("*") * BUCKET_SECONDS).alias("worn_seconds"),
        (F.count_if("has_cue") * BUCKET_SECONDS).alias("meeting_seconds"),
    )
    daily_total = F.sum("worn_seconds").over(
        Window.partitionBy("user_id", "context_date")
    )
    return zone_totals.withColumn("share", F.col("worn_seconds") / daily_total)


def _flag_meeting_contexts(
    updates: DataFrame, cue_terms: DataFrame, *fields: str
) -> DataFrame:
    contexts = current_contexts(updates, *AUDIO_FIELDS, *VISION_FIELDS, *fields)
    return flag_cue(contexts, cue_terms, MEETING, audio_texts() | seen())
