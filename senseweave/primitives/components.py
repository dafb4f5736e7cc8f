"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
passes grows with the logarithm of a component's size, not with its diameter.
A node's edges are never collected into a single task, regardless of its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.primitives.joins import lookup
from senseweave.sources.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, the node with the smallest ID.

    ``edges`` has two columns of node IDs. Root nodes get no row of their own.
    """
    endpoint_cols = edges.columns
    current_edges = _checkpoint_edges(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    while not _is_star_forest(current_edges):
        current_edges = _checkpoint_edges(_small_star(_large_star(current_edges)))
    return current_edges


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter("node != root").distinct())


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, ["root"], ["node"])
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = lookup(edges, _lowest_neighbours(edges), ["node"], ["root"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    nodes = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
