"""Tests for benchmark decontamination, with matching checked against a brute-force search."""

from __future__ import annotations

from itertools import product, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from senseweave.llm.decontamination import (
    drop_contaminated,
    find_matches,
    find_leaked_items,
    summarize_matches,
)
from senseweave.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    documents,
    generate_words,
    has_same_rows,
    generate_text,
    with_clashing_columns,
)

SYMBOL_SEQUENCES = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=40).map(
    lambda s: [*s, 0]
)
BENCHMARK_ITEM_WORDS = generate_words(0, 30)
BENCHMARK_ITEMS = [(9, " ".join(BENCHMARK_ITEM_WORDS))] * 2 + [
    (10, "Déjà vu?"),
    (None, "no id"),
    (1, None),
    (2, "?!"),
]
ROWS = [
    (0, "Intro: " + ", ".join(BENCHMARK_ITEM_WORDS[3:15]).upper() + "... déjà_VU"),
    (1, " ".join(BENCHMARK_ITEM_WORDS[:9])),
    (2, " ".join(BENCHMARK_ITEM_WORDS[9:18])),
    (
        3,
        f"{generate_text(1, 30_000)} {' '.join(BENCHMARK_ITEM_WORDS + BENCHMARK_ITEM_WORDS[:10])}",
    ),
    (4, "DÉJÀ VU, déjà vu"),
    *[(5, "no id")] * 2,
    (6, None),
    (7, ""),
    (None, "déjà vu"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@settings(deadline=None)
@given(SYMBOL_SEQUENCES, SYMBOL_SEQUENCES, st.integers(1, 4))
def test_suffix_array_finds_all_maximal_matches(text, pattern, min_length):
    index = SuffixArray(np.array(text, np.int32))
    suffixes = [list(takewhile(bool, text[start:])) for start in index.order]
    assert suffixes == sorted(suffixes) and len(set(index.order)) == np.count_nonzero(
        text
    )

    expected = []
    for p, t in product(range(len(pattern)), range(len(text))):
        common_prefix = takewhile(
            lambda pair: pair[0] == pair[1] != 0, zip(pattern[p:], text[t:])
        )
        if (length := len(list(common_prefix))) >= min_length and not pattern[
            p - 1
        ] == text[t - 1] != 0:
            expected.append([p, t, length])
    actual = index.maximal_matches(
        np.array(pattern, np.int32), np.full(len(pattern), min_length)
    )
    assert sorted(np.transpose(actual).tolist()) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 50, "block_bytes": 150}])
def test_matches_are_independent_of_shard_and_block_size(spark, sizes):
    matches_df = find_matches(documents(spark, ROWS), make_benchmark_df(spark), **sizes)
    assert has_same_rows(
        summarize_matches(matches_df).drop("matches").collect(),
        [
            (0, 15, 14, 12, ["10", "9"]),
            (1, 9, 0, 0, []),
            (2, 9, 0, 0, []),
            (3, 30_040, 40, 30, ["9"]),
            (4, 3, 0, 0, []),
            (5, 2, 2, 2, []),
            (6, 0, 0, 0, []),
            (7, 0, 0, 0, []),
            (None, 2, 2, 2, ["10"]),
        ],
    )
    assert find_leaked_items(matches_df).filter("item_id = 9").collect() == [
        (9, 2, 30, 3, 30_000, 0)
    ]


def test_overlapping_matches_count_each_word_once(spark):
    docs_df = documents(spark, [(0, "ha " * 5000 + "end")])
    benchmark_df = make_benchmark_df(spark, [(0, "ha " * 40)])
    assert summarize_matches(find_matches(docs_df, benchmark_df)).first().n_hit == 5000


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert has_same_rows(
        clean_df.collect(), docs_df.filter("doc_id IN (1, 2, 4, 6, 7)").collect()
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == len(ROWS)
    assert (
        drop_contaminated(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
