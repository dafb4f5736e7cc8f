"""Tests for packing documents into shards."""

from __future__ import annotations

import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from senseweave.llm.sharding import (
    assign_shards,
    pack_bins,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, has_same_rows, generate_text


def assert_contiguous_slots(df):
    for _, slots in df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_pack_bins_assigns_each_demand_to_best_matching_bin():
    capacities = np.array([[9.0, 1.0], [1.0, 9.0]])
    demands = np.array([[1, 5], [5, 1], [4, 0], [1, 1]])
    assert pack_bins(demands, capacities, np.ones(2)).tolist() == [1, 0, 0, 1]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [
        (rng.choice([1, 30]), int(rng.lognormvariate(3, 1))) for _ in range(8000)
    ]
    rows = [
        (n, f"{n}" + f" {'x' * word_length}" * word_count)
        for n, (word_length, word_count) in enumerate(lengths)
    ]
    rows += [(-n, "a much copied text") for n in range(1, 900)]
    assigned_df = assign_shards(
        documents(spark, rows), 5, lane_groups=1000
    ).checkpoint()

    loads = (
        assigned_df.groupBy("shard")
        .agg(F.sum("size"), F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    loads = np.array(loads)[:, 1:]
    assert len(loads) == 5 and np.all(np.ptp(loads, axis=0) < 0.02 * loads.mean(axis=0))
    assert assigned_df.filter("doc_id < 0").select("shard").distinct().count() == 1
    assert_contiguous_slots(assigned_df)
    reassigned_df = assign_shards(
        documents(spark, rows[::-1]).repartition(7), 5, lane_groups=1000
    )
    assert reassigned_df.exceptAll(assigned_df).isEmpty()


def test_many_null_texts_do_not_skew_shard_sizes(spark):
    rows = [
        (n, None if n % 3 == 0 else generate_text(n, 50 + n % 100)) for n in range(3000)
    ]
    sizes = (
        assign_shards(documents(spark, rows), 8).groupBy("shard").sum("size").collect()
    )
    assert max(size for _, size in sizes) < 1.02 * min(size for _, size in sizes)


def test_assigns_slots_and_preserves_columns_for_edge_case_rows(spark, tmp_path):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]), (None, "one")] * 2
    corpus_df = documents(spark, rows)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert has_same_rows(
        assign_shards(corpus_df, 40).select("doc_id", "size", "text_crc32").collect(),
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded],
    )
    sharded_df = shard_documents(corpus_df, 3).checkpoint()
    assert_contiguous_slots(sharded_df)
    assert has_same_rows(
        *(df.drop("shard", "slot").collect() for df in (sharded_df, corpus_df))
    )

    write_shards(sharded_df, f"{tmp_path}/shards")
    slots_by_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("*/shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == len(rows) and all(
        slots == sorted(slots) for slots in slots_by_shard
    )


def test_document_epochs_are_spread_within_one_shard(spark):
    corpus_df = documents(
        spark, [(n, generate_text(n, 20), epoch) for n in range(300) for epoch in "abc"]
    )
    rows = sorted(
        shard_documents(corpus_df, 2)
        .select("shard", "slot", "doc_id", "source")
        .collect()
    )
    assert has_same_rows(
        [row[2:] for row in rows], corpus_df.select("doc_id", "source").collect()
    )
    assert len({row[:2] for row in rows}) == 900
    assert len({(row.doc_id, row.shard) for row in rows}) == 300
    assert sum(row.doc_id == next_row.doc_id for row, next_row in pairwise(rows)) < 20


def test_texts_are_shuffled_once(spark, capsys):
    shard_documents(documents(spark, [(1, "a"), (2, "b")]), 2).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search(r"\b(row|text)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_no_documents(spark):
    assert shard_documents(documents(spark, []), 4).collect() == []
