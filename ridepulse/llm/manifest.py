"""A Merkle manifest of a dataset: one root for all rows, and for every row what proves that it belongs.

Leaves are ranked within their group and every node is labelled with the interval of leaf ranks that it
covers.  A node's ancestors are the nodes whose intervals contain its own: each level is joined to the one
above on the bucket of ranks that an interval lies in.  What remains of the parent's interval belongs to the
siblings.  Every `FANOUT` nodes in a row have one parent; the tops of all groups are the leaves of one more
tree, whose top is the root.

Null fields have a mark of their own, rows without an id come first, repeated rows are leaves of their own,
and an empty table has no rows and no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.components import stored

FANOUT = 8


def row_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each with its length before it, so that no two rows read alike."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (grp, place, digest, ...) with their rank `low` = `high` within grp by place and digest, and the group's `size`."""
    order = ["grp", "place", "digest"]
    runs = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ranked-leaves")
    within = Window.partitionBy("grp")
    starts = runs.groupBy("grp", "part").agg(F.count("*").alias("held"), F.min("row").alias("first")).select(
        "grp", "part", (F.sum("held").over(within.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"), F.sum("held").over(within).alias("size"))
    return runs.join(starts, ["grp", "part"]).withColumn("low", F.col("row") + F.col("shift")).withColumn("high", F.col("low")).drop("part", "row", "shift", "place")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """One node for each `width` leaf ranks, with its children in order; the top of a group of one leaf is that leaf."""
    children = F.array_sort(F.collect_list(F.struct("low", *[c for c in nodes.columns if c not in ("grp", "size", "low", "children")])))
    found = nodes.groupBy("grp", "size", F.floor(F.col("low") / width).alias("bucket")).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), children.alias("children"))
    return found.drop("bucket").withColumn("digest", F.when(F.col("size") > 1, F.sha2(_joined(F.col("children")), 256)).otherwise(F.col("children")[0]["digest"]))


def _with_step(path: Column, children: Column, low: Column, high: Column) -> Column:
    """The path of a node below one with `path` and `children`: the digests on both sides of its interval come first."""
    step = F.struct(_joined(F.filter(children, lambda c: c["high"] < low)).alias("before"), _joined(F.filter(children, lambda c: c["low"] > high)).alias("after"))
    return F.concat(F.array(step), path)


def tree(leaves: DataFrame) -> list[tuple[int, DataFrame]]:
    """The nodes over leaves (grp, place, digest, item), lowest level first, each with the leaf ranks that a node spans.

    A group has nodes up to the level whose width holds it all; its node there is its top.
    """
    width, nodes = FANOUT, stored(_parents(ranked(leaves), FANOUT), "tree-level")
    levels, largest = [(width, nodes)], nodes.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below, width = nodes.filter(F.col("size") > width).drop("children"), width * FANOUT
        nodes = stored(_parents(below, width), "tree-level")
        levels.append((width, nodes))
    return levels


def tops(levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """grp and digest of every group's top."""
    found = [nodes.filter(F.col("size") <= width).filter(F.col("size") > width // FANOUT if width > FANOUT else F.lit(True)) for width, nodes in levels]
    return reduce(DataFrame.union, [nodes.select("grp", "digest") for nodes in found])


def proofs(levels: list[tuple[int, DataFrame]], above: DataFrame) -> DataFrame:
    """grp, digest and item of every leaf with its group's `top`, the `root` and a `path` to it.

    above has the root and the path to it for the top of every grp.  A path holds a pair of texts per level:
    the siblings' digests before and after the node.
    """
    known = None
    for width, nodes in reversed(levels):
        found = nodes.filter(F.col("size") <= width).withColumn("top", F.col("digest")).join(above.select("grp", "root", "path"), "grp")
        if known is not None:
            bucket = F.floor(F.col("low") / (width * FANOUT))
            parent = known.select("grp", bucket.alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                                  F.col("children").alias("family"), "top", "root", "path")
            below = nodes.filter(F.col("size") > width).withColumn("bucket", bucket).join(parent, ["grp", "bucket"]).filter("low >= from AND high <= to")
            path = _with_step(F.col("path"), F.col("family"), F.col("low"), F.col("high"))
            found = found.unionByName(below.withColumn("path", path).select(*found.columns))
        known = found
    leaf = known.select("grp", "size", "top", "root", "path", "children", F.explode("children").alias("leaf"))
    path = F.when(F.col("size") > 1, _with_step(F.col("path"), F.col("children"), F.col("leaf.low"), F.col("leaf.high"))).otherwise(F.col("path"))
    return leaf.select("grp", "leaf.digest", "leaf.item", "top", "root", path.alias("path"))


def manifest(rows: DataFrame, group: str, order: str, digest: Column, carry: list[Column]) -> DataFrame:
    """Carried columns with leaf, subroot (of the row's group), root and path of every row.

    Groups follow each other in the order of their bytes, the null group first.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = rows.select(name.alias("grp"), F.col(order).alias("place"), digest.alias("digest"), F.struct(*carry).alias("item"))
    levels = tree(stored(leaves, "leaves"))
    over = tree(tops(levels).select(F.lit("").alias("grp"), F.col("grp").alias("place"), "digest", F.col("grp").alias("item")))
    none = F.array().cast("array<struct<before:string,after:string>>")
    groups = proofs(over, tops(over).select("grp", F.col("digest").alias("root"), none.alias("path")))
    found = proofs(levels, groups.select(F.col("item").alias("grp"), "root", "path"))
    return found.select("item.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path add up to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
