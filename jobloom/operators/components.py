"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. Reseeding the
hash per iteration shrinks any graph, including long chains, by a constant fraction, so the number of iterations
is logarithmic in the size of the largest component. Fully contracted components drop out of the edge list.
High-degree nodes only go through aggregations and salted joins; their neighbours are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from jobloom.operators.joins import lookup_join
from jobloom.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another node.

    ``edges`` must have two id columns. Each component is identified by its minimum node id.
    """
    remaining_edges = scratch.keep(_deduplicate_edges(edges.toDF("a", "b")))
    leader_maps = []
    while not remaining_edges.isEmpty():
        leader_maps.append(
            scratch.keep(_choose_leaders(remaining_edges, seed=len(leader_maps)))
        )
        remaining_edges = scratch.keep(
            _deduplicate_edges(
                _replace_with_leaders(
                    _replace_with_leaders(remaining_edges, "a", leader_maps[-1]),
                    "b",
                    leader_maps[-1],
                )
            )
        )
    if not leader_maps:
        return remaining_edges.toDF("node", "component")

    roots = leader_maps.pop()
    while leader_maps:
        roots = scratch.keep(_replace_with_leaders(leader_maps.pop(), "leader", roots))
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "leader", spread_by="node").select(
        "node", "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)`` by taking two hops, each to the minimum-hash node among a node and its neighbours."""
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("priority"),
    )
    leaders = candidates.groupBy("node").agg(
        min_by("candidate", "priority").alias("leader")
    )
    return _replace_with_leaders(leaders, "leader", leaders)


def _replace_with_leaders(
    pairs: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` of a two-column DataFrame with its leader, if it has one."""
    (other_col,) = set(pairs.columns) - {node_col}
    joined = lookup_join(
        pairs,
        leaders.select("node", "leader").toDF(node_col, "_leader"),
        node_col,
        "left",
        spread_by=other_col,
    )
    return joined.withColumn(node_col, coalesce("_leader", node_col)).select(
        *pairs.columns
    )
