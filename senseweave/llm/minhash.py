"""Word shingling, MinHash signatures and LSH banding for finding similar texts.

For min-max signatures see Ji et al., "Min-Max Hash for Jaccard Similarity" (ICDM 2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from senseweave.llm import ragged
from senseweave.llm.texts import map_text_chunks, to_python_list

# Small enough for a chunk's shingles to stay in the CPU cache while they are permuted.
SKETCH_BYTES = 512 * 1024


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit multipliers that are deterministic across machines."""
    return np.array(
        [xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def hash_words(texts: pa.Array, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text.

    ASCII letters are lowercased first. Each text's hashes are followed by ``padding`` zeros.
    """
    pad, parts = np.zeros(padding, np.uint64), []
    for text in to_python_list(texts):
        words = text.lower().split()
        parts += np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), pad
    return np.concatenate(parts), np.array([len(part) for part in parts[::2]])


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    run_hashes = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset, multiplier in enumerate(generate_hash_multipliers(width, seed=1)):
        run_hashes += hashes[offset : offset + len(run_hashes)] * multiplier
    run_hashes ^= run_hashes >> 32
    return run_hashes * generate_hash_multipliers(1, seed=2)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. A shorter text is a single shingle. Each band has ``band_rows`` values,
    with enough bands to keep the false negative rate at the threshold within ``miss_rate``.

    With ``min_max``, each permutation yields its minimum and maximum, so half as many are needed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    min_max: bool = True

    def __post_init__(self) -> None:
        counts_valid = min(self.shingle_words, self.band_rows) >= 1
        if not (counts_valid and 0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(f"Not a valid similarity: {self}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingles(self, text: bytes) -> Iterable[tuple[bytes, ...]]:
        """Return a text's shingles as word tuples, including duplicates."""
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    def hash_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all 64-bit shingle hashes, including duplicates, and the count per text."""
        width = self.shingle_words
        hashes, word_counts = hash_words(texts, padding=width - 1)
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = ragged.lengths_to_offsets(word_counts + width - 1)[:-1]
        return hash_runs(hashes, width)[ragged.concat_ranges(starts, counts)], counts

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row for each text that has shingles.

        Two signatures match at each position with probability equal to the Jaccard similarity.
        Minima come before maxima, so the two values of a permutation fall in different bands.
        """
        size = self.bands * self.band_rows
        reducers = (np.minimum, np.maximum) if self.min_max else (np.minimum,)
        multipliers = generate_hash_multipliers(math.ceil(size / len(reducers)), seed=3)
        values = (hashes >> 32).astype(np.uint32)
        starts = ragged.lengths_to_offsets(counts[counts > 0])[:-1]
        extrema = np.empty((len(reducers), len(multipliers), len(starts)), np.uint32)
        for permutation_idx, multiplier in enumerate(multipliers):
            permuted = values * multiplier.astype(np.uint32)
            permuted += (multiplier >> 32).astype(np.uint32)
            for reducer_idx, reducer in enumerate(reducers):
                extrema[reducer_idx, permutation_idx] = reducer.reduceat(
                    permuted, starts
                )
        return np.concatenate(extrema)[:size].T

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count and, if nonzero, one LSH key per band."""
        hashes, counts = self.hash_shingles(texts)
        weighted = self.signatures(hashes, counts) * generate_hash_multipliers(
            self.bands * self.band_rows, 4
        )
        band_keys = weighted.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        is_first = ragged.run_start_mask(hashes)
        is_first[ragged.lengths_to_offsets(counts[counts > 0])[:-1]] = True
        bands = ragged.as_lists(band_keys, (counts > 0) * self.bands)
        return ragged.as_structs(
            {"n_shingles": ragged.segment_sums(is_first, counts), "bands": bands}
        )


def sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``id``, ``n_shingles`` and the LSH band keys (``bands``) for each ``text``."""
    sketch = map_text_chunks(
        similarity.sketch, "n_shingles long, bands array<long>", SKETCH_BYTES
    )
    return texts.select("id", F.inline(F.array(sketch)))
