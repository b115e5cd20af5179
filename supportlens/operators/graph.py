"""Graph stages over link tables: connected components and hop depths.

Both iterate DataFrame joins until nothing changes. Each round's result is
written with a reliable ``checkpoint()`` so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.workspace import checkpoint_root


def undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Both directions of every edge, without self loops or repeats, as (u, v)."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Labels are node ids, so they form a forest. Each round a node takes the
    smallest label among its neighbours and offers it to the node its own label
    names, which moves whole groups at once; then every node takes the label of
    its label. Long chains therefore settle in a number of rounds that grows with
    the logarithm of their length, and the loop ends when a round changes nothing.
    Minimum aggregates combine map-side, so a hub node with many links is reduced
    before the shuffle. Returns (node, component).
    """
    checkpoint_root(edges.sparkSession)
    e = undirected(edges, src, dst).checkpoint()
    labels = e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.min("u")).alias("label")).checkpoint()
    while True:
        near = (
            e.join(labels.select(F.col("node").alias("v"), F.col("label").alias("_lv")), "v")
            .groupBy(F.col("u").alias("node"))
            .agg(F.min("_lv").alias("_near"))
        )
        seen = labels.join(near, "node").select("node", "label", F.least("label", "_near").alias("_low"))
        offers = seen.select("node", "_low").unionByName(seen.select(F.col("label").alias("node"), "_low"))
        hooked = offers.groupBy("node").agg(F.min("_low").alias("_low")).checkpoint()
        jumped = hooked.join(hooked.select(F.col("node").alias("_low"), F.col("_low").alias("_hop")), "_low").select(
            "node", F.least("_low", "_hop").alias("_next")
        )
        step = labels.join(jumped, "node").checkpoint()
        labels = step.select("node", F.col("_next").alias("label"))
        if step.where(F.col("_next") != F.col("label")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


#: Frontiers of the search that are kept apart before they are merged into one table.
FRONTIERS_KEPT = 16


def hops_to_roots(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Fewest hops along directed edges src -> dst from each node to a root.

    Roots are nodes with no outgoing edge (depth 0). A breadth-first search runs
    backwards from all roots at once until no new node is found; nodes that reach
    no root (cycles) get a null depth. Each depth is written once; now and then the
    written ones are merged, so the plan stays short on deep chains.
    Returns (node, depth).
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct().checkpoint()
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct().checkpoint()
    has_out = e.select(F.col("u").alias("node")).distinct()
    frontier = nodes.join(has_out, "node", "left_anti").withColumn("depth", F.lit(0).cast("long")).checkpoint()
    found = [frontier]
    while not frontier.isEmpty():
        reached = reduce(DataFrame.unionByName, found)
        if len(found) == FRONTIERS_KEPT:
            reached = reached.checkpoint()
            found = [reached]
        frontier = (
            e.join(frontier.select(F.col("node").alias("v"), "depth"), "v")
            .groupBy(F.col("u").alias("node"))
            .agg((F.min("depth") + 1).alias("depth"))
            .join(reached.select("node"), "node", "left_anti")
            .checkpoint()
        )
        found.append(frontier)
    return nodes.join(reduce(DataFrame.unionByName, found), "node", "left").select("node", "depth")
