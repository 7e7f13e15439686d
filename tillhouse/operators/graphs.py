"""Connected components and shortest paths, using a number of joins logarithmic in the longest path length."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.sources.scratch import keeps_only_result, materialize

# The edge list is often much smaller than the data that the session's shuffle partitions were tuned for.
LINKS_PER_TASK = 50_000

# Parent pointers to follow per iteration when the parent table is broadcast, so a jump needs no shuffle.
_BROADCAST_POINTER_JUMPS = 3


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given a two-column undirected edge list.

    Roots themselves have no row. Each iteration makes every node's smallest neighbour its parent, points the node at
    an ancestor, and moves all other edges to ancestors of their endpoints: the connect, shortcut and alter steps in
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). The edge count never
    grows, and the edges of a high-degree node are never shuffled into a single task.
    """
    src_col, dst_col = links.columns
    edges, edge_count, changed = _materialize_edges(
        links.select(*_orient_edge(src_col, dst_col), F.lit(True).alias("moved"))
    )
    while changed:
        num_partitions = math.ceil(edge_count / LINKS_PER_TASK)
        edges, edge_count, changed = _materialize_edges(
            _propagate_roots(edges, num_partitions), num_partitions
        )
    return edges.table


def _orient_edge(src_col: str, dst_col: str) -> list[Column]:
    return [
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ]


def _propagate_roots(edges: Lookup, num_partitions: int) -> DataFrame:
    """Return the edges after one iteration. An edge that hasn't `moved` points from its node to a root."""
    parents_df = edges.table.groupBy(F.col("node").alias("child")).agg(
        F.min("root").alias("parent")
    )
    parent_lookup = edges.reduced_to(parents_df.coalesce(num_partitions), "child")

    def follow_parents(df: DataFrame, steps: int) -> DataFrame:
        for _ in range(steps):
            df = parent_lookup.join(df, "left").selectExpr(
                "coalesce(parent, child) AS child",
                "other",
                "crossing",
                "parent IS NOT NULL AS climbing",
            )
        return df

    num_jumps = _BROADCAST_POINTER_JUMPS if parent_lookup.fits_broadcast else 1
    # Only edges between two trees have their larger endpoint replaced. An edge to the parent keeps its node.
    upper_df = parent_lookup.join(
        edges.table.withColumn("child", F.col("node")), "left"
    ).selectExpr(
        "parent AS child", "struct(node, root) AS other", "root <> parent AS crossing"
    )
    lower_df = follow_parents(upper_df, num_jumps - 1).selectExpr(
        "other.root AS child", "if(crossing, child, other.node) AS other", "crossing"
    )
    return follow_parents(lower_df, num_jumps).select(
        *_orient_edge("child", "other"), F.expr("crossing OR climbing AS moved")
    )


def _materialize_edges(
    edges_df: DataFrame, num_partitions: int | None = None
) -> tuple[Lookup, int, bool]:
    """Deduplicate edges and drop self-loops. Return the edges, their count and whether any `moved`."""
    metrics = Observation()
    deduped_df = (
        edges_df.filter("node <> root")
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
    observed_df = deduped_df.observe(
        metrics, F.count("*").alias("edges"), F.bool_or("moved").alias("moved")
    ).drop("moved")
    return (
        Lookup(
            observed_df.coalesce(num_partitions) if num_partitions else observed_df,
            "node",
        ),
        metrics.get["edges"],
        bool(metrics.get["moved"]),
    )


@keeps_only_result
def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `source` to every other reachable `target`, given two-column directed edges.

    Once all paths of up to n hops are known, every longer shortest path of up to 2n hops is a path of exactly n hops
    followed by a known one. Each iteration therefore doubles the search depth and extends only the longest paths.
    """
    edges_df = links.toDF("source", "target").filter("source <> target").distinct()
    paths_df = materialize(edges_df.withColumn("hops", F.lit(1)))
    depth = 1
    while True:
        frontier_df = paths_df.filter(F.col("hops") == depth).select(
            "source", F.col("target").alias("via")
        )
        suffixes_df = paths_df.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + depth).alias("hops"),
        )
        extended_df = (
            frontier_df.join(suffixes_df, "via").filter("source <> target").drop("via")
        )
        shortest_df = (
            paths_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        metrics = Observation()
        paths_df = materialize(
            shortest_df.observe(metrics, F.max("hops").alias("hops"))
        )
        depth *= 2
        if metrics.get["hops"] != depth:
            return paths_df
