"""Detection of cues that categorize a context, such as a meeting, a question or a workout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.operators.contexts import current_contexts
from senseweave.operators.rules import RuleMatcher, Texts, audio_texts, seen
from senseweave.schemas import AUDIO, CONTEXT_KEY, VISION

MEETING = "meeting"
QUESTION = "question"

AUDIO_FIELDS = ("audio.transcript",)
VISION_FIELDS = ("vision.scene_description", "vision.objects")


def build_cue_rules(cue_terms: DataFrame, only: str | None = None) -> RuleMatcher:
    """Build a matcher with one rule per cue term, optionally limited to the cue in ``only``."""
    if only:
        cue_terms = cue_terms.filter(F.col("cue") == only)
    rules = cue_terms.selectExpr(
        "modality", "cue", "cue_rank", "term", "array(term) AS terms"
    )
    return RuleMatcher(rules)


def find_audio_cues(updates: DataFrame, cue_terms: DataFrame) -> DataFrame:
    """Return one row per current context and cue matched in its transcript."""
    return _match_cues(
        current_contexts(updates, *AUDIO_FIELDS), cue_terms, audio_texts()
    )


def find_visual_cues(updates: DataFrame, cue_terms: DataFrame) -> DataFrame:
    """Return one row per current context and cue matched in its scene description or objects."""
    return _match_cues(current_contexts(updates, *VISION_FIELDS), cue_terms, seen())


def select_primary_cues(updates: DataFrame, cue_terms: DataFrame) -> DataFrame:
    """Return each current context's top-ranked audio cue and visual cue, or null if none match."""
    contexts = current_contexts(updates, *AUDIO_FIELDS, *VISION_FIELDS)
    tagged = build_cue_rules(cue_terms).attach(
        contexts, CONTEXT_KEY, audio_texts() | seen()
    )

    def select_top_cue(modality: str) -> Column:
        modality_rules = f"filter(rules, rule -> rule.modality = '{modality}')"
        ranked = f"transform({modality_rules}, rule -> (rule.cue_rank AS rank, rule.cue AS cue))"
        return F.expr(f"array_min({ranked}).cue AS {modality}_cue")

    return tagged.select(
        *CONTEXT_KEY, select_top_cue(AUDIO.name), select_top_cue(VISION.name)
    )


def flag_cue(
    contexts: DataFrame, cue_terms: DataFrame, cue: str, texts: Texts
) -> DataFrame:
    """Add ``has_cue``, which is true if a context's ``texts`` contain any term of ``cue``."""
    tagged = build_cue_rules(cue_terms, only=cue).attach(contexts, CONTEXT_KEY, texts)
    return tagged.withColumn("has_cue", F.expr("size(rules) > 0")).drop("rules")


def _match_cues(contexts: DataFrame, cue_terms: DataFrame, texts: Texts) -> DataFrame:
    matches = build_cue_rules(cue_terms).explode(
        contexts, CONTEXT_KEY, texts, ["cue", "cue_rank", "term"]
    )
    # Current contexts are already partitioned by their key, so this needs no second shuffle.
    return matches.groupBy(*CONTEXT_KEY, "cue").agg(
        F.min("cue_rank").alias("cue_rank"),
        F.sort_array(F.collect_set("term")).alias("matched_terms"),
    )
