"""Approximate nearest neighbour search over learned partitions, with exact Euclidean reranking.

Inputs have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null, or if its
vector is null, empty or zero, has a null or non-finite component, or doesn't match the index
dimension. Duplicate rows count once, other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from senseweave.llm import ragged
from senseweave.llm.router import Router, partition_graph
from senseweave.session import register_package_by_value
from senseweave.sources.storage import checkpoint

_GRAPH_DEGREE = 10
_SAMPLE_ROWS_PER_PART = 32
_DISTANCES_PER_BATCH = 2**21
_PAIRS_PER_BATCH = 2**13


@dataclass(frozen=True)
class LearnedIndex:
    """Vectors partitioned by a learned router. ``probes`` sets the partitions searched per query."""

    rows: DataFrame
    router: Router
    probes: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        target_recall: float = 0.98,
        sample_rows: int = 16_384,
        holdout_rows: int = 200,
        block_rows: int = 16_384,
        seed: int = 0,
    ) -> LearnedIndex:
        """Fit a router on a hash-based sample of at most ``sample_rows``, and index every row.

        Up to ``holdout_rows`` sampled rows are held out of training and searched by brute force
        against all rows. The probe count is tuned to reach ``target_recall`` on their neighbours.
        A task compares about ``block_rows`` rows with as many queries, even in skewed partitions.
        """
        register_package_by_value()
        valid_vectors = _filter_valid_vectors(vectors)
        sample = (
            valid_vectors.orderBy(F.xxhash64(F.lit(seed), "id"))
            .limit(sample_rows)
            .toArrow()
        )
        lengths = sample["vector"].combine_chunks().value_lengths().to_numpy()
        dimension = int(np.bincount(lengths).argmax()) if len(sample) else 1
        sample = sample.filter(lengths == dimension)
        holdout = sample[: min(holdout_rows, len(sample) // 4)]

        router = _fit_router(
            vectors, _to_matrix(sample["vector"][len(holdout) :], dimension), seed
        )
        rows = checkpoint(_route_vectors(valid_vectors, router, lambda _: 1))
        index = cls(rows, router, len(router.biases), block_rows)
        if index.probes == 1 or not len(holdout):
            return index
        holdout = vectors.sparkSession.createDataFrame(holdout, valid_vectors.schema)
        depths = index._search(holdout, k).select("probe").toArrow()["probe"].to_numpy()
        return replace(
            index, probes=int(np.quantile(depths, target_recall, method="higher")) + 1
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedIndex:
        """Load an index written by :meth:`save`."""
        weights, biases, probes, block_rows = spark.read.parquet(
            f"{path}/router"
        ).first()
        router = Router(np.array(weights), np.array(biases))
        return cls(spark.read.parquet(f"{path}/rows"), router, probes, block_rows)

    def save(self, path: str) -> None:
        """Write the rows and router as Parquet tables. An existing index is never overwritten."""
        self.rows.write.parquet(f"{path}/rows")
        model = (self.router.weights.tolist(), self.router.biases.tolist())
        self.rows.sparkSession.createDataFrame(
            [(*model, self.probes, self.block_rows)],
            ["weights", "biases", "probes", "block_rows"],
        ).write.parquet(f"{path}/router")

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find each query's ``k`` nearest rows in its probed partitions, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``. Ties are
        broken by lowest id. A query probes extra partitions if needed to reach ``k`` other rows.
        """
        return self._search(_filter_valid_vectors(queries), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of :meth:`search` against a brute-force search."""
        exact = replace(self, probes=len(self.router.biases)).search(queries, k)
        approximate = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))).first()[
            0
        ]

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        sizes = self._part_sizes(self.rows)
        min_probes = self.probes

        def count_probes(ranked_parts: np.ndarray) -> np.ndarray:
            return np.maximum(
                min_probes, (sizes[ranked_parts].cumsum(axis=1) <= k).sum(axis=1) + 1
            )

        probes = checkpoint(_route_vectors(queries, self.router, count_probes))
        row_blocks, query_blocks = map(
            self._blocks_of_part, (sizes, self._part_sizes(probes))
        )
        tile_keys = ["part", "row_block", "query_block"]
        row_tiles = _replicate_to_tiles(
            self.rows, "row_block", row_blocks, "query_block", query_blocks
        )
        query_tiles = _replicate_to_tiles(
            probes, "query_block", query_blocks, "row_block", row_blocks
        )
        dimension = len(self.router.weights)
        candidates = (
            query_tiles.groupBy(*tile_keys)
            .cogroup(row_tiles.groupBy(*tile_keys))
            .applyInArrow(
                lambda left, right: _rerank(left, right, dimension, k),
                "query_id long, vec_id long, score double, probe int",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window))
        return ranked.filter(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])

    def _part_sizes(self, routed: DataFrame) -> np.ndarray:
        sizes = dict(routed.groupBy("part").agg(F.count_distinct("id")).collect())
        return np.array(
            [sizes.get(partition, 0) for partition in range(len(self.router.biases))]
        )

    def _blocks_of_part(self, sizes: np.ndarray) -> Column:
        """Return the number of blocks in each row's partition."""
        return F.get(F.lit((sizes // self.block_rows + 1).astype(np.int32)), "part")


def find_nearest_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and exact distances for each query's ``k`` nearest rows.

    Rows with the query's own id are excluded. A matrix product selects the candidates, with a
    tolerance for floating-point error.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    sq_norms = (rows**2).sum(axis=1)
    batch_size = _DISTANCES_PER_BATCH // (len(rows) + 1) + 1
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        batch = queries[start : start + batch_size]
        ids_differ = query_ids[start : start + batch_size, None] != row_ids
        scores = np.where(ids_differ, sq_norms - 2 * batch @ rows.T, np.inf)
        kth = min(k, len(rows)) - 1
        cutoff = np.partition(scores, kth)[:, kth] + 1e-10 * (
            sq_norms.max() + (batch**2).sum(axis=1)
        )
        query_idx, row_idx = np.nonzero(ids_differ & ~(scores > cutoff[:, None]))
        chunks = np.array_split(
            np.arange(len(row_idx)), len(row_idx) // _PAIRS_PER_BATCH + 1
        )
        distances = np.concatenate(
            [
                np.linalg.norm(batch[query_idx[chunk]] - rows[row_idx[chunk]], axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((row_ids[row_idx], distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((start + query_idx[top_k], row_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _fit_router(vectors: DataFrame, sample: np.ndarray, seed: int) -> Router:
    n_partitions = min(
        len(sample) // _SAMPLE_ROWS_PER_PART, math.isqrt(vectors.count())
    )
    if n_partitions < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample)

    @F.arrow_udf("array<long>")
    def find_neighbours(nodes: pa.Array) -> pa.Array:
        points = broadcast_sample.value
        ids = nodes.to_numpy()
        _, neighbours, _ = find_nearest_pairs(
            points[ids], ids, points, np.arange(len(points)), _GRAPH_DEGREE
        )
        return ragged.as_lists(neighbours, np.full(len(ids), _GRAPH_DEGREE))

    edges = (
        vectors.sparkSession.range(len(sample)).select(find_neighbours("id")).toArrow()
    )
    graph = _to_matrix(edges[0], _GRAPH_DEGREE)
    rng = np.random.default_rng(seed)
    return Router.fit(sample, graph, partition_graph(graph, n_partitions, rng), rng)


def _route_vectors(
    vectors: DataFrame,
    router: Router,
    count_probes: Callable[[np.ndarray], np.ndarray | int],
) -> DataFrame:
    """Explode each vector into one row per top-ranked partition, with 0-based rank ``probe``.

    ``count_probes`` takes a batch's ranked partitions and returns how many to use for each vector.
    """
    register_package_by_value()

    @F.arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        ranked = router.rank(_to_matrix(batch, len(router.weights))).astype(np.int32)
        counts = np.minimum(count_probes(ranked), np.full(len(ranked), ranked.shape[1]))
        return ragged.as_lists(
            ranked[np.arange(ranked.shape[1]) < counts[:, None]], counts
        )

    valid_rows = vectors.filter(F.size("vector") == len(router.weights))
    return valid_rows.select(
        "id", "vector", F.posexplode(route("vector")).alias("probe", "part")
    )


def _replicate_to_tiles(
    routed: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash rows into blocks by id, and replicate each to every block of the other cogroup side."""
    return routed.select(
        "*",
        F.pmod(F.hash("id"), n_blocks).alias(block_col),
        F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(other_block_col),
    )


def _rerank(queries: pa.Table, rows: pa.Table, dimension: int, k: int) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    row_ids, unique_idx = np.unique(rows["id"].to_numpy(), return_index=True)
    query_vecs = _to_matrix(queries["vector"], dimension)
    row_vecs = _to_matrix(rows["vector"], dimension)
    query_idx, row_idx, distances = find_nearest_pairs(
        query_vecs, query_ids, row_vecs[unique_idx], row_ids, k
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": distances,
            "probe": queries["probe"].take(query_idx),
        }
    )
