"""Tests for mixing sources to exact word budgets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from senseweave.llm.mixing import SourceMix, cycling_weights, named_weights
from senseweave.primitives.joins import BROADCAST_SETTING
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, has_same_rows, generate_text

SOURCES = (
    ["big"] * 300 + ["Z"] * 2 + ["a"] * 35 + ["é"] * 60 + ["🙂"] * 14 + [None] * 50
)
ROWS = [(n, generate_text(n, 5 + n % 40), source) for n, source in enumerate(SOURCES)]
ROWS += [(900 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(None, "no id", "Z"), (950, None, "wordless"), *[(951, "said twice", "Z")] * 2]


def count_words_by_source(rows):
    totals = Counter()
    for _, text, source, *_ in rows:
        totals[source] += len((text or "").encode().split())
    return totals


def compute_reference_allocation(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        unit_budget = (sizes.total() - sum(capped.values())) / sum(weights.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name, w in weights.items()
            if unit_budget * w > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: unit_budget * weight for name, weight in weights.items()
            }
        capped, weights = capped | newly_capped, {
            n: w for n, w in weights.items() if n not in newly_capped
        }


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMix(documents(spark, ROWS), cycling_weights([1, 2, 3]))


def test_each_source_matches_target_allocation(mix):
    sizes = count_words_by_source(ROWS)
    shares = mix.shares().collect()
    assert len(shares) == len(ROWS)
    for source, target in compute_reference_allocation(sizes).items():
        source_rows = [row for row in shares if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(e % 1 > 0 for e in epochs) <= 1
        )


def test_mixed_documents_match_allocated_word_counts_without_python_udfs(
    spark, mix, capsys
):
    mixed_df, word_counts = mix.documents(), Counter()
    assert mixed_df.columns == documents(spark, []).columns
    original_texts = {row[0]: row[1] for row in ROWS}
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.encode().split())
    assert word_counts == Counter(
        dict(mix.shares().groupBy("doc_id").sum("taken").collect())
    )
    mixed_df.explain()
    assert not re.search("Python|Arrow|Exchange hash", capsys.readouterr().out)


def test_sampling_depends_only_on_seed(spark, configure, mix):
    configure(BROADCAST_SETTING, 0)
    docs_df = documents(spark, ROWS[::-1]).repartition(7)
    weights = cycling_weights([1, 2, 3])
    assert has_same_rows(
        SourceMix(docs_df, weights).shares().collect(), mix.shares().collect()
    )
    assert (
        SourceMix(docs_df, weights, seed=1).shares().exceptAll(mix.shares()).count()
        > 50
    )


def test_long_text_and_its_duplicates_are_truncated_at_same_word_boundary(spark):
    docs_df = documents(
        spark, [(1, generate_text(0, 60_000), "books")] * 2 + [(2, "left out", "spam")]
    )
    mixed_df = SourceMix(docs_df, named_weights({"books": 1}), scale=0.5).documents(
        size=F.length
    )
    first_half = generate_text(0, 30_000)
    assert (
        mixed_df.select("text", "size").collect()
        == [(first_half, str(len(first_half)))] * 2
    )


def test_handles_empty_input(spark):
    empty_mix = SourceMix(documents(spark, []), cycling_weights([1]))
    assert empty_mix.shares().collect() == empty_mix.documents().collect() == []
