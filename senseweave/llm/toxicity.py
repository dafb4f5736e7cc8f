"""Score toxicity with a weighted lexicon, and extend the lexicon from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.llm.keys import find_duplicate_keys
from senseweave.llm.lexicon import TextNormalizer, Lexicon, LexiconMatcher
from senseweave.llm.minhash import SimilarityConfig, sketch_texts
from senseweave.llm.texts import (
    iter_chunks,
    map_text_chunks,
    text_bytes,
    to_python_list,
)
from senseweave.session import register_package_by_value
from senseweave.sources.storage import checkpoint

_STEM_LENGTHS = range(4, 9)
# Assume a priori that one term in a thousand is abusive.
_PRIOR_ODDS = 1e-3
# The lift (toxic-to-clean frequency ratio) at which a term gets zero and full weight, respectively.
_HARMLESS_LIFT, _ABUSIVE_LIFT = 8.0, 100.0
_MIN_TERM_WEIGHT = 0.1
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(band_rows=1)


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``n_hits``.

    Each row is scored on its full text alone. Null and empty texts score 0. Duplicate rows and rows
    with a null id are scored as usual. Other columns are ignored, and no shuffle is required.
    """
    stats = documents.select("doc_id", F.inline(F.array(_compute_match_stats(lexicon))))
    score = _density_to_score(F.col("density"), lexicon)
    predicted = (score >= 0.5).cast("int")
    return stats.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "n_hits"
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep the rows that score below 0.5 in :func:`score_toxicity`, preserving all columns."""
    return documents.filter(
        _density_to_score(_compute_match_stats(lexicon)["density"], lexicon) < 0.5
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    examples_per_label: int = 10_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict ``labels.toxic``.

    Trains on a hash-based sample of up to ``examples_per_label`` documents per class, and adds up
    to ``max_terms`` terms with the strongest evidence. Exact and near duplicates count once.
    The threshold is raised if that separates the classes better. Null ids and labels are
    ignored. If either class has no examples, ``base`` is returned unchanged.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    examples = _drop_near_duplicates(
        _sample_examples(documents, valid_labels, examples_per_label)
    )
    sample_counts = dict(examples.groupBy("toxic").count().collect())
    if len(sample_counts) < 2:
        return base
    learned = _select_discriminative_terms(
        examples, sample_counts[1], sample_counts[0], max_terms
    )
    updates = {
        term: max(weight, base.weights.get(term, 0.0))
        for term, weight in learned.items()
    }
    lexicon = replace(base, weights={**base.weights, **updates})

    stats = examples.select("toxic", _compute_match_stats(lexicon)["density"]).toArrow()
    toxic, density = (column.to_numpy() for column in stats.columns)
    totals = dict(valid_labels.groupBy("toxic").count().collect())
    gains = np.where(
        toxic == 1, totals[1] / sample_counts[1], -totals[0] / sample_counts[0]
    )
    return replace(
        lexicon, threshold=max(base.threshold, _find_best_threshold(density, gains))
    )


def _density_to_score(density: Column, lexicon: Lexicon) -> Column:
    return density / (density + lexicon.threshold)


def _compute_match_stats(lexicon: Lexicon) -> Column:
    """Return a struct column with the lexicon match ``density`` and ``n_hits`` of each text."""
    register_package_by_value()

    def match_chunk(texts: pa.Array) -> pa.Array:
        matcher = LexiconMatcher(lexicon)
        stats = [
            matcher.density(text.decode(errors="replace"))
            for text in to_python_list(texts)
        ]
        return pa.array(
            stats, pa.struct([("density", pa.float64()), ("n_hits", pa.int64())])
        )

    return map_text_chunks(match_chunk, "density double, n_hits long")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, examples_per_label: int
) -> DataFrame:
    clean, toxic = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_label)
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(clean.union(toxic))
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = examples.groupBy(F.col("doc_id").alias("id"), "toxic").agg(
        F.max("text").alias("text")
    )
    return checkpoint(deduplicated)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that share most MinHash values with earlier ones.

    Otherwise every rare word in a heavily duplicated toxic text would appear abusive.
    """
    sketches = checkpoint(sketch_texts(examples, _NEAR_DUPLICATE_SIMILARITY))
    collisions = find_duplicate_keys(
        sketches, lambda df: df.selectExpr("id", "explode(bands) AS key")
    )
    counts = collisions.filter("NOT is_first").groupBy("id").count()
    duplicates = checkpoint(
        counts.filter(F.col("count") > _NEAR_DUPLICATE_SIMILARITY.bands / 2)
    )
    return examples.join(F.broadcast(duplicates), "id", "anti")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each normalized word and stem, per chunk and label."""
    normalizer = TextNormalizer()
    for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
        for texts in iter_chunks(
            batch["text"].filter(batch["toxic"].to_numpy() == label)
        ):
            counts = Counter()
            for text in to_python_list(texts):
                words = set(normalizer.words(text.decode(errors="replace")))
                counts.update(words)
                counts.update(
                    {f"{w[:n]}*" for n in _STEM_LENGTHS for w in words if len(w) >= n}
                )
            if counts:
                labels = np.full(len(counts), label)
                yield pa.record_batch(
                    {"term": [*counts], "toxic": labels, "uses": [*counts.values()]}
                )


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> dict[str, float]:
    """Select the top terms, weighted by scaled log lift times the posterior probability of abuse.

    The posterior compares an abusive term with the null hypothesis of equal rates in both classes.
    """
    term_counts = (
        examples.select("toxic", text_bytes().alias("text"))
        .mapInArrow(_count_terms, "term string, toxic long, uses long")
        .groupBy("term")
        .agg(
            F.expr("sum(uses * toxic) AS in_toxic"),
            F.expr("sum(uses * (1 - toxic)) AS in_clean"),
        )
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    log_normalizer = math.log(
        (_ABUSIVE_LIFT * num_toxic + num_clean) / (num_toxic + num_clean)
    )
    log_likelihood_ratio = (
        in_toxic * math.log(_ABUSIVE_LIFT) - (in_toxic + in_clean) * log_normalizer
    )
    lift = (in_toxic / num_toxic) / ((in_clean + 0.5) / num_clean)
    strength = F.least(
        F.log(_ABUSIVE_LIFT / _HARMLESS_LIFT, lift / _HARMLESS_LIFT), F.lit(1.0)
    )
    weight = strength / (1 + F.exp(-log_likelihood_ratio) / _PRIOR_ODDS)
    candidates = term_counts.filter((in_toxic > 1) & (weight >= _MIN_TERM_WEIGHT))
    return dict(
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", weight)
        .take(max_terms)
    )


def _find_best_threshold(density: np.ndarray, gains: np.ndarray) -> float:
    """Return the midpoint between adjacent densities that maximizes the total gain above it.

    Returns 0 if no threshold has a positive gain.
    """
    levels, inverse = np.unique(np.append(density, 0.0), return_inverse=True)
    gain_above = (
        gains.sum() - np.cumsum(np.bincount(inverse[:-1], gains, len(levels)))[:-1]
    )
    if not np.any(gain_above > 0):
        return 0.0
    best_index = gain_above.argmax()
    return float(levels[best_index : best_index + 2].mean())
