"""Iterative graph operators: pointer doubling and connected components.

Both iterate joins until a fixed point. Each round's state is checkpointed to
the shared checkpoint folder, which cuts the lineage (plans stay small and a
lost executor recomputes one round, not all of them). The only value that
reaches the Spark driver per round is a count used to decide whether to go on.
A node that many rows point to is a hot join key on one side only; adaptive
execution splits such skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.storage import freeze


def follow_to_root(steps: DataFrame) -> DataFrame:
    """Walk ``node -> next`` links to the end by pointer doubling.

    ``steps`` has one row per node: (node, next) with next null at a root.
    A node whose ``next`` has no row of its own is also a root's parent: the
    walk stops there. Returns (node, root, depth, in_cycle); root and depth are
    null for nodes whose walk enters a cycle.
    """
    nodes = steps.select("node").distinct()
    dangling = (steps.filter(F.col("next").isNotNull()).select(F.col("next").alias("node")).distinct()
                .join(nodes, "node", "left_anti"))
    state = freeze(
        steps.select("node", F.coalesce("next", "node").alias("ptr"),
                     F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"))
        .unionByName(dangling.select("node", F.col("node").alias("ptr"), F.lit(0).alias("dist"))))
    roots = freeze(steps.filter(F.col("next").isNull()).select(F.col("node").alias("ptr"))
                   .unionByName(dangling.select(F.col("node").alias("ptr"))).distinct())
    pending = state.join(roots, "ptr", "left_anti").count()
    while pending:
        hop = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"))
        state = freeze(state.join(hop, "ptr", "left")
                       .select("node", F.coalesce("ptr2", "ptr").alias("ptr"),
                               (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist")))
        still = state.join(roots, "ptr", "left_anti").count()
        if still == pending:
            break
        pending = still
    done = state.join(roots.withColumn("_root", F.lit(True)), "ptr", "left")
    cycle = F.col("_root").isNull()
    return done.select("node", F.when(~cycle, F.col("ptr")).alias("root"),
                       F.when(~cycle, F.col("dist")).alias("depth"), cycle.alias("in_cycle"))


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components labelled by their smallest node id.

    ``nodes`` has column ``node``; ``edges`` has (src, dst), read as undirected.
    Nodes without an edge are their own component and take no part in the
    rounds; see `star_components` for the method. Returns (node, label).
    """
    linked = star_components(edges)
    return (nodes.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def star_components(edges: DataFrame) -> DataFrame:
    """Components of the nodes that have an edge to another node, as (node, label = smallest node).

    Alternates two steps until the edges no longer change. The large-star step
    links every neighbour greater than a node to the node's smallest neighbour;
    the small-star step does the same with the neighbours below it. Both keep
    components whole, and the rounds needed grow with the logarithm of the
    number of nodes, also on long chains. Each round is checkpointed.
    """
    def fingerprint(state: DataFrame) -> tuple:
        return tuple(state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    def star(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("src").agg(F.min("dst").alias("near")).join(pairs, "src")

    state = freeze(edges.filter(F.col("src") != F.col("dst"))
                   .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    known = fingerprint(state)
    while known[0]:
        both = state.unionByName(state.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (star(both).filter(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("near", "src").alias("dst")).distinct())
        near = star(large)
        state = freeze(near.filter(F.col("dst") != F.col("near")).select(F.col("dst").alias("src"), F.col("near").alias("dst"))
                       .unionByName(near.select("src", F.col("near").alias("dst"))).distinct())
        found = fingerprint(state)
        if found == known:
            break
        known = found
    return (state.select(F.col("src").alias("node"), F.col("dst").alias("label"))
            .unionByName(state.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()))
