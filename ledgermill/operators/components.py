"""Connected components of nodes that are linked, directly or transitively, by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ledgermill.operators.relational import join_dimension
from ledgermill.sources.workspace import materialize


def connected_components_by_keys(
    node_keys: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Map each node to ``root``, the smallest node in its component. The roots themselves are omitted.

    Nodes that share a key get an edge to the smallest of them, rather than pairwise edges.
    """
    shared_keys = (
        node_keys.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), count("*").alias("n"))
        .filter("n > 1")
    )
    # Hint a sort-merge join: the input may be exploded rows, which Spark underestimates and could broadcast.
    edges = join_dimension(node_keys, shared_keys.hint("merge"), keys, "inner").select(
        col(node_col).alias("high"), "low"
    )
    return connected_components_by_edges(edges, node_col)


def connected_components_by_edges(edges: DataFrame, node_col: str) -> DataFrame:
    """Map each non-root node to its component's ``root``, given edges from a ``high`` node to a ``low`` one.

    Edges are contracted by the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increase the edge count and halve long paths per iteration.
    """
    edges = materialize(
        edges.select("high", "low").filter(col("high") != col("low")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias(node_col), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_dimension(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: any node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n_links")
    )
    return degrees.filter("is_high = 1 AND n_links > 1").isEmpty()
