"""Prove that rows belong to a dataset: a tree of hashes whose nodes are labelled by the leaves they cover.

Leaves are numbered per tree, and every node bears the interval of leaf numbers under it.  A node's parent is the one
a level up whose interval holds its own, and its siblings cover what the parent's interval has besides.  Both follow
from numbers alone, so that each level is one join of the nodes with those above, by tree and interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.storage import written

# Consecutive nodes that make one of the level above.
FANOUT = 8
# Characters of a digest in hexadecimal.
DIGEST = 64


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in order, each with its length in front, or `-` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(path: Column, digest: Column) -> Column:
    """The root that a leaf's digest leads to by way of its siblings."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a leaf's siblings, level by level, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree by `key`, and add their tree's size; no tree has to fit in a task."""
    order = ["tree", F.col("key").asc_nulls_first(), "digest", "row"]
    spread = leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    sorted_leaves = written(spread.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted-leaves")
    parts = sorted_leaves.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("place").alias("begin"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    parts = parts.select("tree", "part", (before - F.col("begin")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return sorted_leaves.join(parts, ["tree", "part"]).withColumn("first", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above numbered leaves, level by level, each with its interval and its children's digests."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves.withColumn("last", F.col("first")), 1
    while width < largest:
        width *= FANOUT
        group = F.floor(F.col("first") / width).alias("group")
        # A tree whose nodes have come down to one is complete.
        grown = below.filter(F.col("size") > width // FANOUT).groupBy("tree", "size", group)
        in_order = F.sort_array(F.collect_list(F.struct("first", "digest")))
        nodes = grown.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.array_join(in_order["digest"], "").alias("children"))
        below = written(nodes.withColumn("digest", F.sha2("children", 256)).drop("group"), "hash-nodes")
        levels.append(below)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Each tree with the digest of its topmost node."""
    tops, width = leaves.filter("size = 1").select("tree", "digest"), 1
    for nodes in levels:
        width *= FANOUT
        tops = tops.union(nodes.filter(F.col("size") <= width).select("tree", "digest"))
    return tops


def _proved(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand every node's siblings down to the leaves; `tops` has subroot, root and path for each tree's top."""
    above, width = None, FANOUT ** len(levels)
    for nodes in [*reversed(levels), leaves]:
        complete = nodes.filter(F.col("size") <= width).join(tops, "tree")
        if above is not None:
            group = F.floor(F.col("first") / (width * FANOUT))
            inner = nodes.filter(F.col("size") > width).withColumn("group", group).join(above, ["tree", "group"])
            # The node's interval parts its parent's in what lies before it and what lies after.
            place = ((F.col("first") - F.col("from")) / width).cast("int") * DIGEST
            before = F.substring(F.col("held"), F.lit(1), place)
            after = F.substring(F.col("held"), place + DIGEST + 1, F.lit(FANOUT * DIGEST))
            path = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("path"))
            complete = complete.unionByName(inner.withColumn("path", path).drop("group", "from", "held"))
        if width > 1:
            group = F.floor(F.col("first") / width).alias("group")
            above = complete.select("tree", group, F.col("first").alias("from"), F.col("children").alias("held"), "subroot", "root", "path")
        width //= FANOUT
    return complete


def hash_manifest(docs: DataFrame, columns: Sequence[str], tree: str = "lang", key: str = "doc_id", also: Mapping[str, Column] | None = None) -> DataFrame:
    """Hash every row into one tree per value of `tree`, and the trees' tops into one root.

    Leaves are ordered by `key`, null first, and trees by the bytes of their value, null first.  While a level has
    several nodes, every FANOUT consecutive ones make a node whose digest is that of their joined digests.

    Returns one row per input row: `key`, the columns of `also` (expressions over `docs`), leaf (digest of `columns`),
    subroot, root, and path: per level, the digests of the siblings before and after.  `folded` leads from a leaf
    along its path to the root.  Null and empty values have digests of their own; rows with equal keys are ordered by
    digest, and equal rows take each other's places; a table without rows has no root.
    """
    also = dict(also or {})
    carried = F.struct(F.col(key).alias("key"), *[value.alias(name) for name, value in also.items()]).alias("carried")
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree")
    leaves = _numbered(docs.select(named, F.col(key).alias("key"), row_digest([F.col(name) for name in columns]).alias("digest"), carried))
    levels = _levels(leaves)
    trees = _numbered(_tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    upper = _levels(trees)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = _tops(trees, upper).select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), no_path.alias("path"))
    tops = written(_proved(trees, upper, root).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "tree-tops")
    proved = _proved(leaves, levels, tops)
    return proved.select(
        F.col("carried.key").alias(key), *[F.col("carried")[name].alias(name) for name in also], F.col("digest").alias("leaf"), "subroot", "root", "path"
    )
