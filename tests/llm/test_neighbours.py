"""Tests for nearest-neighbour search, checked against a brute-force search."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from senseweave.llm.neighbours import LearnedIndex
from senseweave.llm.router import partition_graph
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df).checkpoint()


def find_neighbours_by_brute_force(points, query_ids):
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            int(n) for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        results += [
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(nearest, start=1)
        ]
    return results


def test_few_probes_achieve_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(scale=3, size=(30, 16))
    points = centroids[rng.integers(30, size=3000)] + rng.normal(size=(3000, 16))
    points[1::3] = points[1]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    expected = find_neighbours_by_brute_force(points, range(0, 3000, 50))

    index = LearnedIndex.build(vectors_df, sample_rows=1500, block_rows=200)
    num_partitions = len(index.router.biases)
    assert index.rows.count() == len(points) and index.probes <= num_partitions / 4
    retrieved_pairs = {
        (row.query_id, row.vec_id) for row in index.search(queries_df).collect()
    }
    recall = len(retrieved_pairs & {(row[0], row[2]) for row in expected}) / len(
        expected
    )
    assert index.measure_recall(queries_df) == pytest.approx(recall) and recall >= 0.9
    assert (
        sorted(
            replace(index, probes=num_partitions, block_rows=40)
            .search(queries_df)
            .collect()
        )
        == expected
    )
    assert (
        replace(index, probes=1).search(queries_df, k=300).count()
        == 300 * queries_df.count()
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 2.0]), (3, [1.0, -2.0]), (4, [1.0, 0.0])]
    vectors_df = table(
        spark,
        [*valid_rows * 2, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
    )
    LearnedIndex.build(vectors_df).save(str(tmp_path))
    neighbours_df = LearnedIndex.load(spark, str(tmp_path)).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]


def test_handles_empty_input(spark):
    assert LearnedIndex.build(table(spark, [])).search(table(spark, [])).collect() == []


def test_graph_partitions_are_balanced_with_small_edge_cut():
    nodes = np.arange(700)
    cliques = nodes[:, None] // 20 * 20 + (nodes[:, None] + np.arange(1, 11)) % 20
    labels = partition_graph(cliques, 7, np.random.default_rng(0))
    assert np.bincount(labels).tolist() == [100] * 7
    assert (labels[cliques] == labels[:, None]).mean() > 0.95
