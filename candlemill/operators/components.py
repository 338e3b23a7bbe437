"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and no step collects all of a node's neighbors in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from candlemill.runtime import materialize


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``node`` and ``other``.

    The root is the smallest node of the component and has no row of its own.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = (
        _symmetrize_edges(edges).groupBy("other").agg(F.min("node").alias("lowest"))
    )
    target = least("other", "lowest").alias("other")
    return edges.join(min_neighbors, "other").select("node", target).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    neighbor_edges = edges.join(min_neighbors, "node").select("other", "lowest")
    return _canonicalize_edges(
        min_neighbors.union(neighbor_edges).toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        count("*").alias("links"), F.min("other").alias("lowest")
    )
    return degrees.filter((col("links") > 1) & (col("lowest") < col("node"))).isEmpty()
