"""Load tokenizer files and cache tokenization results per distinct word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from senseweave.llm.texts import to_python_list
from senseweave.sources.storage import resolve_filesystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MEMO_BYTES = 48 * 1024**2

# A split pattern whose matches never contain whitespace or depend on context beyond it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# No match spans a letter and the punctuation after it, so it is also safe to split there.
_PUNCTUATED = "([a-z])([!#$%*,.:;?])"
# Normalizers that never depend on context across whitespace.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a ``tokenizers`` file, defaulting to the word BPE in ``$TOKENIZER_DIR``."""
    fs, path = resolve_filesystem(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    with fs.open_input_stream(path) as file:
        return file.read().decode()


def supports_per_word_tokenization(tokenizer_json: str) -> bool:
    """Return whether tokenizing word by word is known to match tokenizing the whole text."""
    config = json.loads(tokenizer_json)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    split_config = (first.get("pattern"), first.get("behavior"), first.get("invert"))
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        split_config == ({"Regex": _WORD_PATTERN}, "Removed", True)
        and [step["type"] for step in rest] == ["ByteLevel"]
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and all(re.fullmatch(r"<[\w|/]+>", token) for token in added_tokens)
    )


class TokenizationCache:
    """Splits texts into independently tokenized pieces and caches the results.

    Pieces are words if the tokenizer supports it, and whole, uncached texts otherwise. As part of a
    broadcast variable, the cache is shared by all tasks on a Python worker. It resets when full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.by_word = supports_per_word_tokenization(tokenizer_json)
        self._pieces = self._results = None

    def apply(
        self, texts: pa.Array, func: Callable[[list[str]], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the result of ``func`` for each piece in order, and the piece count per text."""
        texts = texts.cast(pa.string())
        if not self.by_word:
            return func(to_python_list(texts)), np.ones(len(texts), np.int64)
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, _PUNCTUATED, r"\1 \2")
        )
        encoded = words.flatten().dictionary_encode()
        results = self._look_up(encoded.dictionary, func)
        return results.take(encoded.indices), words.value_lengths().to_numpy()

    def _look_up(
        self, unique_pieces: pa.Array, func: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        if (
            self._pieces is None
            or self._pieces.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            self._pieces, self._results = unique_pieces, func(
                to_python_list(unique_pieces)
            )
            return self._results
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, func(to_python_list(misses))])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return self._results.take(cache_indices)
