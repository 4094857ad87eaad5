"""Connected components of an edge table by alternating large-star and small-star rounds.

Each round is two aggregations and two joins over the edge table (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  The number of rounds grows with the logarithm of
the component diameter, not with the diameter itself, so long chains of near copies converge
quickly.  Every round's edges are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor be recovered from the last round rather than from the start.

At convergence every non-root node has exactly one edge, to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.session import checkpoint_root

MAX_ROUNDS = 64


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(u, v)`` with ``u > v``, no self loops, no repeats."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    lowest = lowest.withColumn("m", F.least("u", "m"))
    linked = both.filter(F.col("v") > F.col("u")).join(lowest, "u")
    return _canonical(linked.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = lowest.select("u", F.col("m").alias("v"))
    return _canonical(linked.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge and it leads to a node with no smaller one.

    Large- and small-star rounds keep connectivity, so a star forest is the final answer.
    """
    counted = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    branching = counted.filter(F.col("n") > 1).select(F.lit(1).alias("x"))
    chained = edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").select(F.lit(1).alias("x"))
    return not branching.unionByName(chained).limit(1).collect()


def component_roots(edges: DataFrame, *, src: str = "a", dst: str = "b",
                    max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, root`` for every node that has an edge: ``root`` is its component's smallest node.

    Nodes without edges are not listed; callers give them their own component.  Raises when
    the rounds do not settle within ``max_rounds``.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("root")).distinct()
    members = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return members.unionByName(roots.select(F.col("root").alias("node"), "root"))


def label_components(nodes: DataFrame, edges: DataFrame, *, node_col: str = "photo_id",
                     src: str = "a", dst: str = "b", out: str = "cluster") -> DataFrame:
    """Every row of ``nodes`` with ``out``: the smallest node of its component (itself if alone)."""
    roots = component_roots(edges, src=src, dst=dst).select(
        F.col("node").alias(node_col), F.col("root").alias("_root"))
    joined = nodes.join(roots, node_col, "left")
    return joined.withColumn(out, F.coalesce(F.col("_root"), F.col(node_col))).drop("_root")
