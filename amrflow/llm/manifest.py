"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group, in order of their key, are the leaves of a tree in which
every ``FANOUT`` consecutive nodes are hashed into one; the groups' subroots
are the leaves of a last tree.  A node is labelled with the interval of leaf
ranks that it covers.  Its parent is the node of the next level whose interval
contains its own, found by joining on the interval's bucket at that level; its
siblings are what the parent's interval holds besides its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.llm.stored import stored
from amrflow.operators.indexing import position_within

FANOUT = 16


def sha256(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; nulls as a dash."""

    def framed(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256(*map(framed, columns))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Levels above ``leaves`` (``tree, low, high, digest`` and more), each with its nodes' children.

    A first node with a single child is no node of its own: its tree has ended
    with that child.
    """
    levels, below, width = [], leaves, FANOUT
    while not levels or not below.isEmpty():
        child = F.struct("low", "high", "digest", *[c for c in below.columns if c not in {"tree", "low", "high", "digest"}])
        nodes = below.groupBy("tree", F.floor(F.col("low") / width).alias("bucket")).agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sort_array(F.collect_list(child)).alias("children"))
        level = stored(nodes.withColumn("ended", (F.col("bucket") == 0) & (F.size("children") == 1)).withColumn(
            "digest", F.when(F.col("ended"), F.col("children")[0]["digest"]).otherwise(
                sha256(F.array_join("children.digest", "")))), "manifest-level")
        levels.append(level)
        below = level.where("not ended").select("tree", "low", "high", "digest")
        width *= FANOUT
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = levels[0]
    for level in levels[1:]:
        roots = roots.select("tree", "digest", "ended").unionByName(level.select("tree", "digest", "ended"))
    return roots.where("ended").select("tree", "digest")


def _step(node: Column, siblings: Column) -> Column:
    """Digests of the parent's interval before and after the node's own."""
    before = F.filter(siblings, lambda s: s["high"] < node["low"])
    after = F.filter(siblings, lambda s: s["low"] > node["high"])
    return F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))


def _extended(node: Column, parent: str = "") -> Column:
    """The path of a child of a node: one more step, unless the child is the root itself."""
    path, ended, children = (F.col(parent + c) for c in ("path", "ended", "children"))
    return F.when(ended, path).otherwise(F.concat(F.array(_step(node, children)), path))


def _attach(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with each node's path: ``above`` holds ``tree, path`` and more for every root."""
    carried = [c for c in above.columns if c != "tree"]
    upper, width = None, FANOUT ** len(levels)
    for level in reversed(levels):
        attached = level.where("ended").join(above, "tree")
        if upper is not None:
            parents = upper.select(*[F.col(c).alias(f"parent_{c}") for c in upper.columns])
            inside = level.where("not ended").join(parents, (
                (F.col("tree") == F.col("parent_tree")) & (F.floor(F.col("low") / (width * FANOUT)) == F.col("parent_bucket"))
                & (F.col("low") >= F.col("parent_low")) & (F.col("high") <= F.col("parent_high"))))
            own = F.struct("low", "high")
            attached = attached.unionByName(inside.select(
                *level.columns, _extended(own, "parent_").alias("path"),
                *[F.col(f"parent_{c}").alias(c) for c in carried if c != "path"]))
        upper, width = attached, width // FANOUT
    return upper


def build_manifest(rows: DataFrame, group: str = "tree", key: str = "key", digest: str = "digest") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path`` to the root.

    Groups are ordered by their bytes, null first; rows of a group by ``key``
    (null first), then by ``digest``.  ``path`` lists for every level the
    joined digests of the siblings before and after.  Equal rows are leaves of
    their own.  Of other columns, all are kept; no rows give no rows.
    """
    others = [c for c in rows.columns if c not in {group, key, digest}]
    # A sign before every group's name tells null and the empty string apart and keeps the order.
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(digest).alias("digest"), F.struct(F.col(key).alias("key"), *others).alias("row"))
    leaves = position_within(leaves.withColumn("order", F.col("row.key")), ["tree"], ["order", "digest"], "low")
    levels = _grow(leaves.select("tree", "low", F.col("low").alias("high"), "digest", "row"))
    subroots = position_within(_roots(levels), [], ["tree"], "low")
    top = _grow(subroots.select(F.lit("").alias("tree"), "low", F.col("low").alias("high"), "digest", F.col("tree").alias("name")))
    root = _roots(top).select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    paths = _attach(top, root).select("root", "path", "ended", "children", F.explode("children").alias("node")).select(
        F.col("node.name").alias("tree"), F.col("node.digest").alias("subroot"), "root", _extended(F.col("node")).alias("path"))
    found = _attach(levels, stored(paths, "manifest-subroots")).select(
        "subroot", "root", "path", "ended", "children", F.explode("children").alias("node"))
    return found.select(F.col("node.row.key").alias(key), F.col("node.digest").alias(digest),
                        *[F.col("node.row")[c].alias(c) for c in others], "subroot", "root", _extended(F.col("node")).alias("path"))


def proof_digest(path: Column | str) -> Column:
    """Digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf gives with the siblings of ``path``; another leaf gives another root."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, p: sha256(p["before"], node, p["after"]))
