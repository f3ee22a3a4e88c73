"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tabulith.llm.frames import join_lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, given edges from ``node`` to a smaller ``root``.

    The minimum nodes themselves are omitted from the output. Each iteration uses aggregations and joins, so
    adjacency lists are never built, and long chains converge in a logarithmic number of iterations.
    """
    edges = materialize(
        edges.select("node", "root").where(col("node") > col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(materialize(_large_star_step(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return (
        degrees.where((col("degree") > 1) & (col("least") < col("node"))).count() == 0
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return join_lookup(edges, min_neighbours, "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    rewired_edges = (
        join_lookup(edges, min_neighbours)
        .where(col("root") > col("least"))
        .select("root", "least")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "root").distinct()
