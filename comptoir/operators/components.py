"""Connected components of a graph given as edges, in a logarithmic number of rounds.

Each round makes two passes over the edges. The first links every larger
neighbour of a node to the smallest node it knows, the second does the same
for the smaller neighbours. Paths halve from round to round, so a chain of a
million links needs about twenty rounds. The rounds end when the edges no
longer change: each node then points at the smallest node of its component.
No pairs of nodes that share a neighbour are formed, so a node with very many
neighbours costs one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.sources.warehouse import stored


def component_labels(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another; ``component`` is the smallest node reachable.

    Edges with a NULL end and edges from a node to itself link nothing.
    """
    pairs = stored(
        edges.where(F.col(source) != F.col(target))
        .select(F.greatest(source, target).alias("node"), F.least(source, target).alias("component"))
        .distinct(),
        "edges",
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs
        before = state
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        pairs = _relinked(both, F.col("component") > F.col("node"))
        pairs = _relinked(pairs, F.lit(True), keep_node=True)


def _relinked(links: DataFrame, chosen: Column, keep_node: bool = False) -> DataFrame:
    """Link the chosen neighbours of each node (and with ``keep_node`` the node itself) to its smallest neighbour or itself.

    The smallest neighbours are written before the join, so that Spark knows
    their size and can split the rows of a node with very many neighbours.
    """
    smallest = stored(
        links.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("smallest")), "smallest"
    )
    moved = (
        links.where(chosen).join(smallest, "node").select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    )
    if keep_node:
        moved = moved.unionByName(smallest.withColumnRenamed("smallest", "component"))
    return stored(moved.where(F.col("node") != F.col("component")).distinct(), "edges")


def connected_components(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, composante)`` for every node of ``memberships`` (one row per node and key it holds).

    Nodes that hold the same key belong together, directly or through others.
    """
    held = stored(memberships.select(node, key), "memberships")
    hubs = stored(held.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(node).alias("_hub")), "hubs")
    labels = component_labels(held.join(hubs, key), node, "_hub").withColumnRenamed("node", node)
    return (
        held.select(node)
        .distinct()
        .join(labels, node, "left")
        .select(node, F.coalesce("component", node).alias("composante"))
    )
