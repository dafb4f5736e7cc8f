"""Suffix arrays over integer symbols, with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from senseweave.llm import ragged


class MaximalMatches(NamedTuple):
    """Exact matches between a pattern and a text that can't be extended in either direction."""

    in_pattern: np.ndarray
    in_text: np.ndarray
    length: np.ndarray


class SuffixArray:
    """A text's sorted suffixes. Texts and patterns end with the sentinel 0, which never matches."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        self.order = _sort_suffixes(symbols)

    def maximal_matches(
        self, pattern: np.ndarray, min_lengths: np.ndarray
    ) -> MaximalMatches:
        """Find all maximal matches that meet the ``min_lengths`` entry for their pattern position.

        All pattern suffixes are searched together. Each tracks the range of text suffixes that
        share its prefix so far, and narrows it by binary search one symbol at a time.
        A text suffix that leaves the range has reached its longest match.
        """
        starts = np.flatnonzero(
            (pattern > 0) & (_distance_to_sentinel(pattern) >= min_lengths)
        )
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        matches, depth = [np.empty((3, 0), np.int64)], 0
        while len(starts):
            targets = pattern[starts + depth]
            next_low = self._first_at_least(targets, low, high, depth)
            next_high = self._first_at_least(
                targets + (targets > 0), next_low, high, depth
            )
            eligible = np.flatnonzero(min_lengths[starts] <= depth)
            for range_start, range_end in ((low, next_low), (next_high, high)):
                counts = range_end[eligible] - range_start[eligible]
                pattern_pos = np.repeat(starts[eligible], counts)
                text_pos = self.order[
                    ragged.concat_ranges(range_start[eligible], counts)
                ]
                preceding = pattern[pattern_pos - 1]
                is_left_maximal = (preceding == 0) | (
                    preceding != self._symbols[text_pos - 1]
                )
                lengths = np.full_like(text_pos, depth)
                matches.append(
                    np.stack([pattern_pos, text_pos, lengths])[:, is_left_maximal]
                )
            active = next_low < next_high
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1
        return MaximalMatches(*np.concatenate(matches, axis=1))

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the first suffix with a symbol >= target at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _distance_to_sentinel(symbols: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the next sentinel (0)."""
    ends = np.flatnonzero(symbols == 0)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied suffixes that haven't ended."""
    order = np.flatnonzero(symbols)
    suffix_lengths = _distance_to_sentinel(symbols)
    rank = np.zeros(len(symbols), np.int64)
    active = np.arange(len(order))
    keys = symbols[order]
    depth = 1
    while len(active):
        key_order = np.argsort(keys)
        positions = order[active] = order[active][key_order]
        is_run_start = ragged.run_start_mask(keys[key_order])
        rank[positions] = np.maximum.accumulate(active * is_run_start) + 1
        is_tied = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[positions] >= depth
        )
        active = active[is_tied]
        positions = positions[is_tied]
        keys = rank[positions] << 32 | rank[positions + depth]
        depth *= 2
    return order
