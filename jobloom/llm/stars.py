"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both operations need only an aggregation to find each node's minimum neighbour and a join with the result, which Spark
splits when high-degree nodes cause skew. Adjacency lists are never collected, and the edge count never increases.
"""

from __future__ import annotations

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

from jobloom.sources.scratch import Scratch


def star_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, component`` for the graph given by the two-column ``edge_list``.

    Each component is labelled by its minimum node, which has no row of its own in the output.
    """
    pairs = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    edges = scratch.keep(
        pairs.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(
            _small_star(scratch.keep(_large_star(edges, scratch)), scratch)
        )
    return edges.toDF("node", "component")


def _find_min_neighbours(
    edges: DataFrame, node_col: str, scratch: Scratch
) -> DataFrame:
    return scratch.keep(
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    joined = edges.join(_find_min_neighbours(edges, "low", scratch), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined = edges.join(_find_min_neighbours(edges, "high", scratch), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("edges")
    )
    return nodes.filter((col("has_lower") == 1) & (col("edges") > 1)).count() == 0
