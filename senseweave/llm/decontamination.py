"""Detect benchmark contamination in a training corpus using per-shard suffix arrays.

Each task processes one shard of documents at a time, building a suffix array and searching it for
every suffix of the benchmark. No document text is shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.llm import ragged
from senseweave.llm.suffix_array import SuffixArray
from senseweave.llm.texts import (
    CHUNK_BYTES,
    map_text_chunks,
    text_bytes,
    to_python_list,
)
from senseweave.primitives.joins import checkpoint_for_lookup
from senseweave.session import broadcast_with_code

BLOCK_BYTES = 8 * 1024**2
# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words`` and the maximal exact ``matches`` with benchmark items per ``doc_id``.

    A match has a ``start`` in the document, a ``length``, an ``item_id`` and an ``item_start``.
    Lengths and zero-based offsets are in words. A match covers at least ``window`` words, or all
    of a shorter item. Words are runs of ASCII alphanumeric and non-ASCII characters, and matching
    is case-insensitive for ASCII only.

    Null and empty texts have no words or matches. Rows with the same id, including null, are
    merged into one with all their matches and the largest word count. Other columns are ignored.
    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    match_type = f"struct<start long, length long, item_id {id_type}, item_start long>"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        block = broadcast_with_code(
            documents.sparkSession, _BenchmarkBlock(block_items, window)
        )
        result = map_text_chunks(
            lambda shard: block.value.search(shard),
            f"n_words long, matches array<{match_type}>",
            shard_bytes,
        )
        return documents.select("doc_id", F.inline(F.array(result)))

    return (
        reduce(DataFrame.union, map(search_block, range(num_blocks)))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches"),
        )
    )


def summarize_matches(matched: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words covered by any match), ``longest_match`` and ``item_ids`` as strings.

    Items with a null id count as matches but are omitted from ``item_ids``.
    """

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial = F.expr("named_struct('words', 0L, 'end', 0L)")
    item_ids = F.array_compact(F.col("matches.item_id").cast("array<string>"))
    return matched.withColumns(
        {
            "n_hit": F.aggregate("matches", initial, accumulate_coverage)["words"],
            "longest_match": F.zeroifnull(F.array_max("matches.length")),
            "item_ids": F.sort_array(F.array_distinct(item_ids)),
        }
    )


def find_leaked_items(matched: DataFrame) -> DataFrame:
    """Return the document count and longest match for each benchmark item found in the corpus."""
    matches = matched.select("doc_id", F.inline("matches"))
    span = F.struct("length", "doc_id", "start", "item_start")
    return (
        matches.groupBy("item_id")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min_by(span, F.struct(-F.col("length"), span)).alias("longest"),
        )
        .select("item_id", "n_documents", "longest.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a match in :func:`find_matches`, preserving all columns."""
    matched = find_matches(documents, benchmark, window).filter(F.size("matches") > 0)
    contaminated = checkpoint_for_lookup(matched.select(F.col("doc_id").alias("id")))
    return documents.join(
        contaminated, documents["doc_id"].eqNullSafe(contaminated["id"]), "anti"
    )


def _tokenize(text: bytes) -> list[bytes]:
    """Split text into normalized words and append an empty end-of-text sentinel."""
    return [*text.translate(_NORMALIZATION_TABLE).split(), b""]


class _BenchmarkBlock:
    """Benchmark items concatenated into a single search pattern of word ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        vocab = defaultdict(count(1).__next__, {b"": 0})
        sequences = [
            [vocab[word] for word in _tokenize(text)]
            for text in items["text"].to_pylist()
        ]
        lengths = np.array([len(seq) for seq in sequences], np.int64)
        self._item_ids = items["item_id"].combine_chunks()
        self._numbers = dict(vocab)
        self._pattern = np.array(
            [word_id for seq in sequences for word_id in seq], np.int32
        )
        self._offsets = ragged.lengths_to_offsets(lengths)
        self._shortest = np.repeat(np.minimum(lengths - 1, window), lengths)

    def search(self, shard: pa.Array) -> pa.Array:
        """Return the word count and matches for each text in a shard."""
        # Out-of-vocabulary words can never match, so they map to the end-of-text sentinel (0).
        sequences = [
            np.fromiter(map(self._numbers.get, words, repeat(0)), np.int32, len(words))
            for words in map(_tokenize, to_python_list(shard))
        ]
        offsets = ragged.lengths_to_offsets([len(seq) for seq in sequences])
        hits = SuffixArray(np.concatenate(sequences)).maximal_matches(
            self._pattern, self._shortest
        )
        pattern_pos, text_pos, length = (
            column[np.argsort(hits.in_text)] for column in hits
        )
        text_idx = np.searchsorted(offsets, text_pos, "right") - 1
        item_idx = np.searchsorted(self._offsets, pattern_pos, "right") - 1
        matches = {
            "start": text_pos - offsets[text_idx],
            "length": length,
            "item_id": self._item_ids.take(item_idx),
            "item_start": pattern_pos - self._offsets[item_idx],
        }
        matches_by_text = ragged.as_lists(
            ragged.as_structs(matches), np.bincount(text_idx, None, len(sequences))
        )
        return ragged.as_structs(
            {"n_words": np.diff(offsets) - 1, "matches": matches_by_text}
        )
