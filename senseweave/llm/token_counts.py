"""Count tokens with vectorized, rank-ordered byte-pair encoding (BPE) merges on ragged arrays."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from senseweave.llm import ragged
from senseweave.llm.texts import (
    iter_chunks,
    map_text_chunks,
    text_bytes,
    to_python_list,
)
from senseweave.llm.vocabulary import TokenizationCache, read_tokenizer
from senseweave.session import broadcast_with_code

_NO_MERGE = np.iinfo(np.int32).max
_MERGE_BYTES = 256 * 1024
# Tokenizer options that affect token counts but that the vectorized merge doesn't support.
_MODEL_FEATURES = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_FEATURES = ("single_word", "lstrip", "rstrip")


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count the tokens in each ``text`` according to a BPE ``tokenizers`` file.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, including
    duplicates and null ids. Null text is treated as empty and has no tokens; no text is truncated.
    Each special token counts as one token. Other columns are ignored, and no shuffle is required.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    counter = broadcast_with_code(documents.sparkSession, TokenCounter(tokenizer_json))
    counts = documents.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        map_text_chunks(lambda texts: counter.value.count(texts), "long").alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


class MergeTable:
    """Applies a BPE model's merge rules to batches of pre-tokens."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._key_ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._inner = _build_symbol_table(vocabulary, "")
        self._final = _build_symbol_table(vocabulary, suffix)

        # All occurrences of a pair can merge at once unless a merge can create a lower-ranked pair.
        ranks = np.arange(len(merges))
        token_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(token_ranks, self._merged, ranks)
        self._well_ordered = bool(
            np.all(np.maximum(token_ranks[left], token_ranks[right]) < ranks)
        )

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of tokens in each pre-token after all merges.

        In each iteration, every sequence merges its lowest-ranked pair. Sequences with no
        mergeable pairs left are counted and removed from the working arrays.
        """
        symbols, segment_ids = self._spell(pre_tokens)
        ranks = self._pair_ranks(symbols, segment_ids, np.arange(len(symbols)))
        finished = [segment_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(ragged.run_start_mask(segment_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            keep = min_ranks != _NO_MERGE
            finished.append(segment_ids[~keep])
            merge_pos = self._without_overlaps(
                np.flatnonzero(keep & (ranks == min_ranks)), segment_ids
            )
            symbols[merge_pos] = self._merged[ranks[merge_pos]]
            keep[merge_pos + 1] = False
            ranks[merge_pos] = ranks[merge_pos - 1] = -1
            symbols = symbols[keep]
            segment_ids = segment_ids[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._pair_ranks(symbols, segment_ids, stale)
        return np.bincount(np.concatenate(finished), minlength=len(pre_tokens))

    def _spell(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id and pre-token index of each in-vocabulary character."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner.take(code_points, mode="clip")
        last_pos = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last_pos] = self._final.take(code_points[last_pos], mode="clip")
        return (
            symbols[symbols >= 0],
            ragged.lengths_to_segment_ids(lengths)[symbols >= 0],
        )

    def _pair_ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in ``pos``."""
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        keys = symbols[pos] << 32 | symbols[next_pos]
        indices = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[indices] == keys)
            & (segment_ids[pos] == segment_ids[next_pos])
            & (next_pos > pos)
        )
        return np.where(is_pair, self._key_ranks[indices], _NO_MERGE)

    def _without_overlaps(self, pos: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs to merge in this step, e.g. every other one in ``aaaaa``."""
        if not self._well_ordered:
            return pos[ragged.run_start_mask(segment_ids[pos])]
        is_run_start = ragged.run_start_mask(pos - np.arange(len(pos)))
        return pos[(pos - np.maximum.accumulate(pos * is_run_start)) % 2 == 0]


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of character + ``suffix``. Unknowns and the last entry are -1."""
    char_ids = {
        ord(token[0]): symbol
        for token, symbol in vocabulary.items()
        if token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1, np.int64)
    table[list(char_ids)] = list(char_ids.values())
    return table


class TokenCounter:
    """Counts tokens with a :class:`MergeTable`. The tokenizer only normalizes and pre-tokenizes."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        token_features = _TOKEN_FEATURES + (
            ("normalized",) if config["normalizer"] else ()
        )
        unsupported = [name for name in _MODEL_FEATURES if model.get(name)]
        unsupported += [
            name for token in added_tokens for name in token_features if token[name]
        ]
        if "merges" not in model or unsupported:
            raise ValueError(
                f"Only plain BPE tokenizers can be counted; found {unsupported}."
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._definition = tokenizer_json
        self._memo = TokenizationCache(tokenizer_json)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(json.loads(self._definition)["model"])

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        counts, pieces_per_text = self._memo.apply(texts, self._count_pieces)
        return pa.array(ragged.segment_sums(counts.to_numpy(), pieces_per_text))

    def _count_pieces(self, pieces: list[str]) -> pa.Array:
        batches = iter_chunks(pa.array(pieces, pa.string()), _MERGE_BYTES)
        return pa.array(
            np.concatenate(
                [self._count_batch(to_python_list(batch)) for batch in batches]
            )
        )

    def _count_batch(self, pieces: list[str]) -> np.ndarray:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        split = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        piece_parts = [self._special.split(piece) for piece in pieces]
        pre_tokens = [
            [text for part in parts for text, _ in split(normalize(part))]
            for parts in piece_parts
        ]
        counts = self._merges.count(list(chain.from_iterable(pre_tokens)))
        special_counts = np.fromiter(map(len, piece_parts), np.int64) - 1
        return (
            ragged.segment_sums(counts, np.fromiter(map(len, pre_tokens), np.int64))
            + special_counts
        )
