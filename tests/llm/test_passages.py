"""Tests for passage-level deduplication."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from senseweave.llm.passages import WindowSampler, remove_duplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    has_same_rows,
    generate_text,
)

PARAGRAPH = generate_words(0, 120)
PASTED = generate_words(1, 51)
SLIDING = generate_words(2, 140)
UNCHANGED_ROWS = [
    (0, f"{generate_text(10, 9)}\n{' '.join(PARAGRAPH)}"),
    (1, f"{generate_text(11, 200)} {' '.join(PASTED)} {generate_text(12, 200)}"),
    (2, " ".join(SLIDING[:100])),
    *[(3, f"{generate_text(13, 60)}\n{generate_text(13, 60)}")] * 2,
    (
        4,
        f"{generate_text(14, 99)} {' '.join(PASTED[:39])} {generate_text(15, 99)}\n{generate_text(10, 9)}",
    ),
    (None, " ".join(PARAGRAPH)),
    *enumerate(EDGE_CASE_TEXTS * 2, start=100),
]
CHANGED_TEXTS = {
    20: f"Né 🙂\n{replace_words(PARAGRAPH, 2, 0).upper()}\nThe end.",
    21: " ".join([generate_text(16, 30_000), "\n".join(PASTED), generate_text(17, 70)]),
    22: " ".join(SLIDING[20:120]),
    23: " ".join(SLIDING[10:110]),
    **dict.fromkeys(range(1000, 1400), " ".join(PARAGRAPH)),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_duplicate_passages(
        documents(spark, [*UNCHANGED_ROWS, *CHANGED_TEXTS.items()])
    ).collect()


@pytest.fixture(scope="module")
def by_id(cleaned):
    return {row.doc_id: row for row in cleaned}


def test_preserves_first_occurrences_short_duplicates_and_edge_case_rows(cleaned):
    rows = [row for row in cleaned if row.doc_id not in CHANGED_TEXTS]
    assert has_same_rows(rows, [(*row, False, [], 0, 0) for row in UNCHANGED_ROWS])


def test_removes_entire_near_duplicate_paragraph(by_id):
    assert (by_id[20].text, by_id[20].n_removed_paragraphs) == ("Né 🙂\nThe end.", 1)
    assert by_id[20].removed == [(5, len(CHANGED_TEXTS[20]) - 8)]


def test_removes_transitive_near_duplicates_and_many_exact_duplicates(by_id):
    assert {by_id[doc_id].text for doc_id in (22, 23, *range(1000, 1400))} == {""}


def test_detects_duplicate_passage_within_and_across_lines(by_id):
    ((start, end),) = by_id[21].removed
    removed_text = CHANGED_TEXTS[21][start:end]
    assert removed_text in "\n".join(PASTED) and len(removed_text.split()) >= 40
    assert (by_id[21].text, by_id[21].n_removed_chars) == (
        CHANGED_TEXTS[21].replace(removed_text, ""),
        len(removed_text),
    )


def test_no_documents(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.integers(1, 45), st.integers(0, 12), st.integers(0, 60), st.integers(0, 10**6)
)
def test_duplicates_of_guaranteed_match_length_share_a_fingerprint(
    window_size, slack, offset, seed
):
    shared_words = generate_words(seed, window_size + slack)
    texts = [
        shared_words,
        [
            *generate_words(seed + 1, offset),
            *shared_words,
            *generate_words(seed + 2, 20),
        ],
    ]
    column = pa.array([" ".join(text).encode() for text in texts])
    (fingerprint,), candidates = (
        WindowSampler(window_size, window_size + slack).fingerprints(column).to_pylist()
    )
    assert {
        "key": fingerprint["key"],
        "word": fingerprint["word"] + offset,
    } in candidates
