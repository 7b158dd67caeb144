"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither
step increases the edge count, and the number of iterations grows with the logarithm of the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.scratch import IterationMaterializer


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row.

    ``edges`` has two columns and is treated as undirected.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    materialize = IterationMaterializer()
    edges = materialize(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "vertex"))
    degrees = endpoints.groupBy("vertex").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour."""
    return prepare_skew_join_lookup(
        edges.groupBy(col("node").alias(node_alias)).agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
