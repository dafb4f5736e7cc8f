"""Question answering, last-seen object lookup and keyword search over a user's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once
from senseweave.functions.json import to_json_line
from senseweave.functions.text import item_set, words
from senseweave.functions.time import format_event_time
from senseweave.inference.models import Model
from senseweave.inference.tasks import ANSWER
from senseweave.operators import replies
from senseweave.operators.contexts import context_subject, current_contexts
from senseweave.operators.cues import AUDIO_FIELDS, QUESTION, VISION_FIELDS, flag_cue
from senseweave.operators.rules import audio_texts
from senseweave.primitives.asof import as_of_join
from senseweave.primitives.joins import lookup, with_group_totals
from senseweave.primitives.timeline import with_range_aggregates
from senseweave.schemas import CONTEXT_KEY
from senseweave.sources.storage import checkpoint

LOOK_BACK_SECONDS = 120
MAX_PLACE_AGE_SECONDS = 300
TOP_HITS = 5

_SPAN_PHRASES_SQL = "transform(spans, span -> array_join(slice(spoken, span.place + 1, span.length), ' '))"
_ANSWER_FIELDS = {"answer": "string", "confidence": "number"}


def get_questions_with_context(
    updates: DataFrame, cue_terms: DataFrame, look_back_seconds: int = LOOK_BACK_SECONDS
) -> DataFrame:
    """Return each spoken question with the scene, place and objects from its look-back window."""
    contexts = current_contexts(
        updates, *AUDIO_FIELDS, *VISION_FIELDS, "location.place_label"
    )
    flagged = flag_cue(contexts, cue_terms, QUESTION, audio_texts())
    enriched = with_range_aggregates(
        flagged.withColumn("question", F.expr("if(has_cue, transcript, NULL)")),
        ["user_id"],
        -look_back_seconds,
        0,
        scene=F.last("scene_description", ignorenulls=True),
        place=F.last("place_label", ignorenulls=True),
        lists=F.collect_list("objects"),
    )
    return enriched.filter("question IS NOT NULL").select(
        *CONTEXT_KEY,
        "second",
        "question",
        F.col("scene").alias("scene_description"),
        F.col("place").alias("place_label"),
        F.sort_array(item_set(F.flatten("lists"))).alias("recent_objects"),
    )


def extract_sightings(
    updates: DataFrame, place_age_seconds: int = MAX_PLACE_AGE_SECONDS
) -> DataFrame:
    """Return one row per object in each current context, with the user's last known place."""
    contexts = current_contexts(
        updates, "vision.objects", "vision.media_ref", "location.place_label AS place"
    )
    place = F.last("place", ignorenulls=True)
    enriched = with_range_aggregates(
        contexts, ["user_id"], -place_age_seconds, 0, place_label=place
    )
    object_name = F.explode(item_set("objects")).alias("object_name")
    return enriched.select("user_id", "second", "media_ref", "place_label", object_name)


def get_last_sightings(updates: DataFrame) -> DataFrame:
    """Return the sighting count and latest sighting for each user and object."""
    grouped = extract_sightings(updates).groupBy("user_id", "object_name")
    return grouped.agg(
        F.count("*").alias("sightings"),
        F.timestamp_seconds(F.max("second")).alias("last_seen_at"),
        F.max_by("media_ref", "second").alias("media_ref"),
        F.max_by("place_label", "second").alias("place_label"),
    )


def answers(updates: DataFrame, cue_terms: DataFrame, model: Model) -> DataFrame:
    """Send each spoken question to the model, using only data available when it was asked.

    The request includes the scene, place, recent objects and latest sighting of each named object.
    """
    questions = checkpoint(get_questions_with_context(updates, cue_terms))
    history = _last_sightings_of_named_objects(
        questions, checkpoint(extract_sightings(updates))
    )
    enriched = questions.join(history, list(CONTEXT_KEY), "left").withColumn(
        "question_id", context_subject()
    )
    request = to_json_line(
        "question",
        format_event_time("second").alias("asked_at"),
        "scene_description",
        "place_label",
        "recent_objects",
        F.coalesce("sightings", F.array()).alias("sightings"),
    )
    raw_replies = model.ask(enriched, ANSWER, "question_id", request)
    return replies.validate_fields(raw_replies, _ANSWER_FIELDS).select(
        *CONTEXT_KEY, "question", *_ANSWER_FIELDS, "error"
    )


def search(
    updates: DataFrame, queries: Sequence[str], top_k: int = TOP_HITS
) -> DataFrame:
    """Return the ``top_k`` contexts per user and query, ranked by per-user IDF term weights."""
    queries = list(dict.fromkeys(queries))
    (tokenized,) = (
        updates.sparkSession.range(1).select(F.transform(F.lit(queries), words)).first()
    )
    vocabulary = sorted({term for terms in tokenized for term in terms})

    fields = ("scene_description", "objects", "transcript", "keywords")
    contexts = current_contexts(
        updates, *VISION_FIELDS, *AUDIO_FIELDS, "audio.keywords"
    )
    matched_terms = F.array_intersect(
        words(F.concat_ws(" ", *fields)), F.lit(vocabulary)
    )
    matched = checkpoint(
        with_columns_evaluated_once(contexts, held=matched_terms).select(
            *CONTEXT_KEY, "held"
        )
    )

    has_term = {term: F.array_contains("held", term) for term in vocabulary}
    weight_cols = {term: f"weight_{index}" for index, term in enumerate(vocabulary)}
    idf_weights = {
        name: F.log(1 + F.try_divide(F.count("*"), F.count_if(has_term[term])))
        for term, name in weight_cols.items()
    }
    # The context id prefix changes every few hours, so it partitions a long history across tasks.
    bucketed = matched.withColumn("period", F.substring("context_id", 1, 12))
    weighted = with_group_totals(bucketed, ["user_id"], ["period"], **idf_weights)

    def score_query(query: str, terms: Sequence[str]) -> Column:
        term_scores = (
            F.when(has_term[t], F.col(weight_cols[t])) for t in sorted(set(terms))
        )
        score = sum(map(F.zeroifnull, term_scores), F.lit(0.0))
        return F.struct(F.lit(query).alias("search_text"), score.alias("score"))

    hits = weighted.filter("size(held) > 0").select(
        *CONTEXT_KEY, F.inline(F.array(*map(score_query, queries, tokenized)))
    )
    rank_window = Window.partitionBy("user_id", "search_text").orderBy(
        F.desc("score"), F.desc("context_id")
    )
    ranked = hits.filter("score > 0").withColumn(
        "hit_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("hit_rank") <= top_k).select(
        "user_id", "search_text", "hit_rank", "context_id", "score"
    )


def _last_sightings_of_named_objects(
    questions: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return the latest sighting of each object a question names, as of the time it was asked."""
    names = sightings.select("user_id", "object_name").distinct()
    names = checkpoint(names.withColumn("parts", words("object_name")))
    prefixes = names.selectExpr(
        "user_id", "get(parts, 0) AS word", "size(parts) AS length"
    )
    names = names.selectExpr(
        "user_id", "object_name", "array_join(parts, ' ') AS phrase"
    )

    # Extract only the n-grams whose first word and length match those of an object name.
    tokenized = with_columns_evaluated_once(questions, spoken=words("question"))
    tokens = tokenized.selectExpr(*CONTEXT_KEY, "posexplode(spoken) AS (place, word)")
    prefix_matches = lookup(
        tokens, prefixes.distinct(), ["user_id", "word"], ["context_id"]
    )
    spans = prefix_matches.filter("length > 0").groupBy(*CONTEXT_KEY)
    phrases = (
        spans.agg(F.expr("collect_list((place, length)) AS spans"))
        .join(tokenized, list(CONTEXT_KEY))
        .selectExpr(
            *CONTEXT_KEY,
            "second",
            f"explode(array_distinct({_SPAN_PHRASES_SQL})) AS phrase",
        )
    )
    mentions = lookup(phrases, names, ["user_id", "phrase"], ["context_id"]).dropna()

    event_time = F.timestamp_seconds("second").alias("at")
    joined = as_of_join(
        checkpoint(mentions.select(*CONTEXT_KEY, event_time, "object_name")),
        sightings.select("user_id", "object_name", "second", "place_label", event_time),
        ["user_id", "object_name"],
        row_time="at",
        row_id="context_id",
        fact_time="at",
        fact_id="second",
        name="seen",
    )
    sighting = F.struct(
        format_event_time("seen.second").alias("seen_at"),
        "object_name",
        "seen.place_label",
    )
    grouped = joined.filter("seen IS NOT NULL").groupBy(*CONTEXT_KEY)
    return grouped.agg(F.sort_array(F.collect_list(sighting)).alias("sightings"))
