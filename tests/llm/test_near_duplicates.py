"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from senseweave.llm import linking
from senseweave.llm.keys import find_duplicate_keys
from senseweave.llm.minhash import SimilarityConfig
from senseweave.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from senseweave.primitives.joins import BROADCAST_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    has_same_rows,
    generate_text,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85, band_rows=6)


def build_shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(texts, width, threshold):
    shingle_sets, roots = [build_shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize("block_texts", [3, 256])
def test_groups_match_brute_force_clustering(spark, configure, block_texts):
    configure(BROADCAST_SETTING, block_texts**3)
    chain_words = generate_words(1, 200)
    boundary_words = generate_words(2, 22)
    long_doc_words = generate_words(3, 30_000)
    texts = [
        *(
            replace_words(generate_words(0, 100), 1 + seed % 2, seed)
            for seed in range(120)
        ),
        *(
            " ".join(chain_words[start : start + 100])
            for start in (40, 0, 35, 5, 30, 10, 25, 15, 20)
        ),
        *(" ".join(boundary_words[:length]) for length in (22, 19, 15)),
        *(replace_words(long_doc_words, num_edits, 1) for num_edits in (0, 500, 3000)),
        *EDGE_CASE_TEXTS * 2,
        *("Two words", "two\tWORDS ", "words two", "É", "é"),
    ]
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), STRICT_SIMILARITY, block_texts
    )
    assert has_same_rows(
        groups_df.collect(), cluster_by_brute_force(texts, 3, Fraction(85, 100))
    )


def test_large_duplicate_groups_use_bounded_tiles_and_linear_work(spark, monkeypatch):
    original_confirm = linking._confirm
    tile_sizes = Counter()

    def record_tile_sizes(assignments_df, *args):
        tile_sizes.update(row.tile for row in assignments_df.collect())
        return original_confirm(assignments_df, *args)

    monkeypatch.setattr(linking, "_confirm", record_tile_sizes)
    texts = [replace_words(generate_words(0, 300), 1, seed) for seed in range(1500)] + [
        generate_text(1, 50)
    ] * 1500
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=50
    )
    assert dict(groups_df.groupBy("component_id").count().collect()) == {
        0: 1500,
        1500: 1500,
    }
    assert max(tile_sizes.values()) < 100 and tile_sizes.total() < 5 * 1500


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 80)
    other_text = generate_text(1, 80)
    expected = [
        (1, text),
        (2, other_text),
        (3, None),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        spark, [*expected, (1, text), (6, text), (6, text), (7, f"{other_text} more")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert has_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    word_lists = [generate_words(seed, 8) for seed in range(1500)]
    texts = pa.array(
        [
            " ".join(part).encode()
            for words in word_lists
            for part in (words[:7], words[1:])
        ]
    )

    def estimate_jaccard(min_max):
        config = SimilarityConfig(min_max=min_max)
        signatures = config.signatures(*config.hash_shingles(texts))
        return (signatures[::2] == signatures[1::2]).mean(axis=1)

    assert estimate_jaccard(True).mean() == pytest.approx(0.5, abs=0.005)
    assert estimate_jaccard(True).var() < 0.8 * estimate_jaccard(False).var()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_band_count_is_minimal_for_target_miss_rate(threshold):
    bands = SimilarityConfig(threshold=threshold, miss_rate=1e-3).bands
    band_miss_rate = 1 - threshold**5
    assert band_miss_rate**bands <= 1e-3 < band_miss_rate ** (bands - 1)


def test_hot_key_is_spread_across_partitions_with_one_row_marked_first(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "explode(array(if(id > 7, -1, -id - 2), id div 2)) AS key"
    duplicates_df = find_duplicate_keys(
        spark.range(4001), lambda df: df.selectExpr("id", key_expr)
    )
    rows = duplicates_df.selectExpr("*", "spark_partition_id() AS task").collect()
    pairs = [(n, n // 2, n % 2 == 0) for n in range(4000)]
    assert has_same_rows(
        [row[:3] for row in rows], pairs + [(n, -1, n == 8) for n in range(8, 4001)]
    )
    assert max(Counter(row.task for row in rows if row.key == -1).values()) < 1000
