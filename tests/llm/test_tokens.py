"""Tests comparing token counts and stored token IDs with the tokenizers library."""

from __future__ import annotations

import json
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from senseweave.llm import vocabulary
from senseweave.llm.plane_files import Layout, PlaneReader, PlaneWriter
from senseweave.llm.token_counts import MergeTable, TokenCounter, count_tokens
from senseweave.llm.token_store import (
    TextEncoder,
    read_manifest,
    read_tokens,
    write_tokens,
)
from senseweave.llm.vocabulary import read_tokenizer, supports_per_word_tokenization
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, has_same_rows, generate_text

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
    (3, "one"),
    (3, "a twin id"),
    (None, "no id"),
]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "'", "́", "<|endoftext|>", "Σ", "aa", "1", "\xa0", "."]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join), min_size=1
)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tools(request):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    assert supports_per_word_tokenization(tokenizer_json) == request.param.startswith(
        "word"
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        TokenCounter(tokenizer_json),
        TextEncoder(tokenizer_json, 1),
    )


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_token_counts_and_ids_match_reference_tokenizer(tools, texts):
    tokenizer, counter, encoder = tools
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    ids, lengths = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [[*doc_tokens, 1] for doc_tokens in expected]


def test_counts_remain_correct_when_full_cache_resets(library, monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 2000)
    counter = TokenCounter(read_tokenizer())
    for text in (generate_text(seed % 4, 60) for seed in range(10)):
        assert counter.count(pa.array([text])).to_pylist() == [
            len(encode_token_ids(library, text))
        ]


def test_merges_creating_higher_priority_pairs_are_applied_sequentially():
    vocab = {
        token: token_id for token_id, token in enumerate(["a", "b", "ab", "aba", "bab"])
    }
    model = models.BPE(vocab, [("ab", "a"), ("a", "b")])
    table = MergeTable(json.loads(Tokenizer(model).to_str())["model"])
    words = ["ababa", "ababab", "bbb", "", "a?b"]
    assert table.count(words).tolist() == [len(model.tokenize(word)) for word in words]


def test_rejects_non_bpe_tokenizer():
    with pytest.raises(ValueError, match="plain BPE"):
        TokenCounter(Tokenizer(models.WordLevel({"a": 0}, "a")).to_str())


def test_counts_tokens_for_every_row(spark, library):
    counts = [len(encode_token_ids(library, text)) for _, text in ROWS]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1)
        for (doc_id, text), n in zip(ROWS, counts)
    ]
    assert has_same_rows(
        count_tokens(documents(spark, ROWS), limit=1).collect(), expected
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_ids_round_trip_in_doc_id_order(spark, library, tmp_path, plane_bits):
    store_dir = str(tmp_path / "a store")
    write_tokens(
        documents(spark, ROWS), store_dir, 70_000, plane_bits=plane_bits, block_ids=999
    )
    (tmp_path / "a store" / "part-00000000-lost-attempt.planes").write_bytes(
        b"half a file"
    )

    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [[*encode_token_ids(library, text), 70_000] for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    stored_rows = read_tokens(spark, store_dir).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (row[0], start, len(doc_tokens), doc_tokens)
        for row, start, doc_tokens in zip(sorted_rows, starts, ids)
    ]
    with pytest.raises(FileExistsError, match="already exists"):
        write_tokens(documents(spark, ROWS), store_dir, 1)


def test_token_offsets_are_contiguous_across_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(documents(spark, [(-n, "a b") for n in range(200)]), str(tmp_path), 1)
    assert read_manifest(spark, str(tmp_path)).count() > 1
    stored_rows = read_tokens(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert has_same_rows(stored_rows, [(n - 199, 3 * n) for n in range(200)])


def test_range_read_skips_files_outside_range(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        documents(spark, [(n, generate_text(n, 3)) for n in range(200)]),
        str(tmp_path),
        1,
    )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    # Corrupt the first and last files so that reading either would fail.
    first, *_, last = sorted(tmp_path.glob("*.planes"))
    for file in (first, last):
        file.write_bytes(b"")
    range_df = read_tokens(
        spark, str(tmp_path), stored_rows[60].start + 1, stored_rows[140].start
    )
    assert has_same_rows(range_df.collect(), stored_rows[61:140])


def test_no_documents(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), 1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert count_tokens(documents(spark, [])).collect() == []


def test_plane_reader_reads_only_required_chunks_and_detects_corruption():
    ids = np.random.default_rng(0).integers(2**32, size=1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, Layout(32, block_ids=100))
    writer.append(ids)
    writer.finish(pa.table({"doc_id": [0], "n_tokens": [1000]}))
    # Flip a bit to corrupt the first chunk.
    corrupted = bytearray(sink.getvalue())
    corrupted[50] ^= 1

    reader = PlaneReader(pa.BufferReader(corrupted))
    assert reader.read(199, 801).tolist() == ids[199:801].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(corrupted[:-1]))
