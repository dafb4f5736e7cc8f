"""Tests for toxicity lexicon matching and learning. Insults and obfuscations are synthetic."""

from __future__ import annotations

import math
import random

import pytest

from senseweave.llm.lexicon import Lexicon, LexiconMatcher
from senseweave.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    has_same_rows,
    generate_text,
)


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT!", 1),
        ("1d10t m0r0n 1o5er", 3),
        ("ѕсum ｍｏｒｏｎ 𝐢𝐝𝐢𝐨𝐭", 3),
        ("$tupid p@thetic id!ot", 3),
        ("stupid$$$ !loser mo​ron", 3),
        ("idiots, shut ... up", 2),
        ("an oxymoron, closer to the trashcan", 0),
        ("the trash can", 0),
        ("trash, a TRASH-can, trash", 2),
    ],
)
def test_terms_match_whole_words_despite_obfuscation(text, hits):
    assert LexiconMatcher(Lexicon()).density(text)[1] == hits


def test_density_uses_max_term_weight_per_word_normalized_by_length():
    matcher = LexiconMatcher(Lexicon({"grub*": 0.5, "grubby": 2.0}, exceptions=()))
    assert matcher.density("grubby grubs eat") == (
        2.5 / math.sqrt(3 + LexiconMatcher.PRIOR_WORDS),
        2,
    )
    assert LexiconMatcher(Lexicon({}, exceptions=())).density("anything") == (0, 0)


def test_scores_full_text_of_every_row(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "fine"),
        (50, generate_text(0, 30_000) + " moron"),
    ]
    toxic_rows = [
        *[(60, "You idiot")] * 2,
        (None, "scum"),
        (61, generate_text(0, 30_000) + " moron" * 99),
    ]
    corpus_df = documents(spark, clean_rows + toxic_rows)
    scored_rows = score_toxicity(corpus_df).collect()
    assert all(
        0 <= row.score < 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (0, 1, 2)} == {0}
    assert has_same_rows(
        [row[:1] for row in scored_rows if row.predicted],
        [row[:1] for row in toxic_rows],
    )
    assert drop_toxic(corpus_df).columns == corpus_df.columns
    assert has_same_rows(
        drop_toxic(corpus_df).select("doc_id", "text").collect(), clean_rows
    )


def test_learns_new_toxic_terms_without_overfitting_to_near_duplicates(spark):
    insults = ["zorg", "quxxy", "wyrmé", "kräck"]
    rng = random.Random(0)
    texts = [
        generate_words(n, 60) + rng.choices(insults, k=3 * (n % 8 == 0))
        for n in range(800)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [(8 * n, replace_words(texts[0], 1, n)) for n in range(1000, 1060)]
    rows += [(9001, " ".join(reversed(generate_words(0, 60))))]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if not 600 <= n < 800 and n != 9001]
    labels = spark.createDataFrame(
        [*labels, (None, 1), (601, None)], "doc_id long, toxic int"
    )

    corpus_df = documents(spark, rows)
    scored_df = score_toxicity(
        corpus_df, learn_lexicon(corpus_df, labels, examples_per_label=400)
    )
    assert scored_df.filter("predicted != int(doc_id % 8 = 0)").collect() == []


def test_no_documents(spark):
    empty_df = documents(spark, [])
    labels = spark.createDataFrame([(1, 1)], ["doc_id", "toxic"])
    assert learn_lexicon(empty_df, labels) == Lexicon()
    assert score_toxicity(empty_df).collect() == []
