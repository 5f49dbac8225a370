"""Connected components of a graph given as an edge table.

Each round, every node joins the neighbour (or itself) of smallest random rank,
and the edges are rewritten between the groups so formed.  A round removes a
constant share of the nodes that still have edges, whatever the graph's shape,
so long chains take as few rounds as dense clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node that has an edge to another.

    Edges may stand in either direction and repeat; loops and edges with a
    null end are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").checkpoint()
    found = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().select(
        "node", F.col("node").alias("component"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(node: str):
            return F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("id"))

        both = edges.union(edges.select("b", "a"))
        moved = both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("was"), F.least("best", rank("a"))["id"].alias("now")).where("was <> now").checkpoint()
        edges = (edges.join(moved, edges.a == moved.was, "left").select(F.coalesce("now", "a").alias("a"), "b")
                 .join(moved, F.col("b") == moved.was, "left").select("a", F.coalesce("now", "b").alias("b"))
                 .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct().checkpoint())
        found = found.join(moved, found.component == moved.was, "left").select(
            "node", F.coalesce("now", "component").alias("component")).checkpoint()
    return found
