"""Deduplicate passages across documents, keeping each in the document with the lowest id.

Paragraphs are clustered by MinHash banding, exact Jaccard similarity and connected components.
This misses passages that are embedded in a longer paragraph or that span several short ones.
Those are detected by fingerprinting word windows selected by content-defined sampling; see
Groot Koerkamp and Pibiri, "The mod-minimizer" (WABI 2024).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.llm import ragged
from senseweave.llm.keys import find_duplicate_keys
from senseweave.llm.linking import find_similarity_components
from senseweave.llm.minhash import (
    SKETCH_BYTES,
    SimilarityConfig,
    hash_runs,
    hash_words,
    generate_hash_multipliers,
    sketch_texts,
)
from senseweave.llm.texts import SPACE, WORD, map_text_chunks, to_python_list
from senseweave.primitives.joins import checkpoint_for_lookup
from senseweave.sources.storage import checkpoint

PARAGRAPH_SIMILARITY = SimilarityConfig(band_rows=4, miss_rate=1e-4, min_max=False)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_LOW_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowSampler:
    """Samples ``words``-word windows so that every span of ``sure_words`` words contains one.

    Selection depends only on the span's content, so duplicate spans always share a window.
    """

    words: int = 40
    sure_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.words <= self.sure_words:
            raise ValueError(f"Not valid windows: {self}")

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the 96-bit ``key`` and starting ``word`` index of each text's sampled windows."""
        hashes, counts = hash_words(texts)
        offsets = ragged.lengths_to_offsets(counts)
        span_starts = ragged.concat_ranges(
            offsets[:-1], np.maximum(counts - self.sure_words + 1, 0)
        )
        is_sampled = np.zeros(len(hashes), bool)
        is_sampled[self._choose(hashes, span_starts)] = True
        starts = np.flatnonzero(is_sampled)
        multipliers = generate_hash_multipliers(2 * self.words, seed=5).reshape(-1, 2)
        high, low = (hashes[starts[:, None] + np.arange(self.words)] @ multipliers).T
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        key = {"high": high.astype(np.int64), "low": (low >> 32).astype(np.int32)}
        windows = {"key": ragged.as_structs(key), "word": starts - offsets[text_idx]}
        return ragged.as_lists(
            ragged.as_structs(windows), np.bincount(text_idx, None, len(texts))
        )

    def _choose(self, hashes: np.ndarray, span_starts: np.ndarray) -> np.ndarray:
        """Select each span's window start from the position of its minimum-hash n-gram."""
        n_candidates = self.sure_words - self.words + 1
        ngram_size = min(self.words, 4 + (self.words - 4) % n_candidates)
        ngram_hashes = hash_runs(hashes, ngram_size)
        minima = ngram_hashes & ~_LOW_BITS | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_span = self.sure_words - ngram_size + 1
        while covered < ngrams_per_span:
            step = min(covered, ngrams_per_span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        min_positions = (minima[span_starts] & _LOW_BITS).astype(np.int64)
        return span_starts + (min_positions - span_starts) % n_candidates


def find_duplicate_paragraphs(
    documents: DataFrame,
    min_words: int = 40,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Find paragraphs that are clustered with a paragraph from a document with a lower id.

    A paragraph is a line with at least ``min_words`` words. Returns its ``doc_id`` and 0-based
    ``line``, and the ``first_doc_id`` and ``first_line`` of its cluster.
    """
    lines = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    has_min_words = F.col("text").rlike(f"^(?:[{SPACE}]*+{WORD}+){{{min_words}}}+")
    texts = lines.filter(has_min_words).select(
        F.struct("doc_id", "line").alias("id"), "text"
    )
    roots = find_similarity_components(
        texts, checkpoint(sketch_texts(texts, similarity)), similarity
    )
    return roots.filter("id.doc_id != root.doc_id").selectExpr(
        "id.*", "root.doc_id AS first_doc_id", "root.line AS first_line"
    )


def find_duplicate_windows(
    documents: DataFrame, sampler: WindowSampler = WindowSampler()
) -> DataFrame:
    """Return ``doc_id`` and starting ``word`` of sampled windows also in a lower-id document."""
    return_type = "array<struct<key struct<high long, low int>, word long>>"
    fingerprints = F.inline(
        map_text_chunks(sampler.fingerprints, return_type, SKETCH_BYTES)
    )
    texts = documents.filter("doc_id IS NOT NULL").selectExpr("doc_id AS id", "text")
    duplicates = find_duplicate_keys(texts, lambda df: df.select("id", fingerprints))
    return duplicates.filter("NOT is_first").selectExpr("id AS doc_id", "word")


def remove_duplicate_passages(
    documents: DataFrame,
    sampler: WindowSampler = WindowSampler(),
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and details of what was removed.

    Removes the matches from :func:`find_duplicate_paragraphs` and :func:`find_duplicate_windows`.
    An exact duplicate of ``sampler.sure_words`` words is always detected, though up to
    ``sure_words - words`` words may remain at either end. Nothing shorter than ``sampler.words`` is
    removed. ``removed`` lists the spans as 0-based, end-exclusive character offsets into the input.

    Duplicates within a document are kept, as are duplicate rows, which count as one document. Rows
    with the same id but different text have the same line and word positions removed. Null and
    empty texts and rows with a null id are returned unchanged. Other columns are ignored, and
    empty input returns no rows.
    """
    paragraphs = find_duplicate_paragraphs(documents, sampler.words, similarity).select(
        "doc_id", "line"
    )
    duplicates = paragraphs.unionByName(
        find_duplicate_windows(documents, sampler), allowMissingColumns=True
    )
    by_document = duplicates.groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"), F.collect_set("word").alias("words")
    )
    joined = documents.select("doc_id", "text").join(
        checkpoint_for_lookup(by_document), "doc_id", "left"
    )

    @F.arrow_udf("text string, removed array<struct<start long, end long>>")
    def remove_passages(
        texts: pa.Array, lines: pa.Array, window_starts: pa.Array
    ) -> pa.Array:
        rows = zip(to_python_list(texts), lines.to_pylist(), window_starts.to_pylist())
        cleaned, spans = zip(
            *(
                _remove_spans(*row, sampler.words) if row[0] else (None, [])
                for row in rows
            )
        )
        return ragged.as_structs(
            {
                "text": pa.array(cleaned, pa.string()),
                "removed": pa.array(spans, pa.list_(_SPAN)),
            }
        )

    affected_text = F.when(F.isnotnull("lines"), F.col("text"))
    return joined.withColumn(
        "cut", remove_passages(affected_text, "lines", "words")
    ).selectExpr(
        "doc_id",
        "coalesce(cut.text, text) AS text",
        "lines IS NOT NULL AS has_repeats",
        "cut.removed",
        "bigint(coalesce(length(text) - length(cut.text), 0)) AS n_removed_chars",
        "coalesce(array_size(lines), 0) AS n_removed_paragraphs",
    )


def _remove_spans(
    text: str, lines: list[int], window_starts: list[int], width: int
) -> tuple[str, list[tuple]]:
    """Remove the given lines and word windows, returning the remaining text and merged spans."""
    line_spans = [line.span() for line in re.finditer(r"[^\n]*\n?", text)]
    word_spans = [word.span() for word in re.finditer(WORD, text)]
    spans = [line_spans[line_idx] for line_idx in lines if line_idx < len(line_spans)]
    spans += [
        (word_spans[word_idx][0], word_spans[word_idx + width - 1][1])
        for word_idx in window_starts
        if word_idx + width <= len(word_spans)
    ]
    merged, kept_segments, position = [], [], 0
    for start, end in sorted(spans):
        if merged and start <= position:
            start = merged.pop()[0]
        else:
            kept_segments.append(text[position:start])
        position = max(position, end)
        merged.append((start, position))
    return "".join([*kept_segments, text[position:]]), merged
