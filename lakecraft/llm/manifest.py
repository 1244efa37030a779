"""A hash tree over a table's records, with a proof for each of them.

Records of one part (a language, a shard) are ranked, and every node of the
tree is labelled with the interval of ranks that it covers.  A node's ancestor
on any level is the one whose interval contains its own; both fall into the same
bucket of that level, so levels are joined on the bucket.  The siblings on the
way to the root are what a parent's interval holds besides the node's own.
The tops of all parts are the leaves of one more tree, whose top is the root.

A record's path lists, level by level, the digests left and right of it.  With
it anyone can recompute the root from the record alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.llm.storage import durable

FANOUT = 8
# monotonically_increasing_id numbers the rows of a task in its lower bits.
ROW_BITS = 33
PATH = "array<struct<left:string,right:string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """Digest of the values in order, each with its UTF-8 length, so that no two records read alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``low``, their rank within ``part`` by ``order``, and ``n``, the size of the part.

    Rows are dealt to tasks by ranges of (part, order); the counts of these ranges give each one's first rank.
    """
    placed = durable(rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order).withColumn(
        "id", F.monotonically_increasing_id())).withColumn("range", F.shiftright("id", ROW_BITS))
    runs = placed.groupBy("part", "range").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("start"))
    whole = Window.partitionBy("part")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("part", "range", "start", F.sum("size").over(whole).alias("n"),
                         F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return placed.join(starts, ["part", "range"]).withColumn("low", F.col("before") + F.col("id") - F.col("start")).drop(
        "id", "range", "start", "before")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Levels of nodes above ``leaves`` (part, n, low, digest).

    A node covers the ranks ``low`` to ``high`` - 1 of its part and lists its
    ``members``.  A part ends on the level where one node covers all of it.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    level, levels, width = leaves.select("part", "n", "low", (F.col("low") + 1).alias("high"), "digest"), [], 1
    while width < largest:
        members = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        level = durable(level.where(F.col("n") > width).groupBy(
            "part", "n", F.floor(F.col("low") / (width * FANOUT)).alias("bucket")).agg(members.alias("members")).select(
            "part", "n", "bucket", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"),
            sha256(F.array_join("members.digest", "")).alias("digest"), "members"))
        levels.append(level)
        width *= FANOUT
    return levels


def tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``part`` and ``digest`` of the node that covers each whole part."""
    found = leaves.where("n = 1").select("part", "digest")
    for level in levels:
        found = found.unionByName(level.where("low = 0 AND high = n").select("part", "digest"))
    return found


def with_paths(leaves: DataFrame, levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """``leaves`` with ``path`` and the other columns of ``top`` (part, path, ...), handed down from level to level."""
    handed = [c for c in top.columns if c != "part"]

    def attached(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
        """``nodes`` with what their parents hand down; a parent's bucket is ``width`` ranks wide."""
        low, side = F.col("low"), lambda keep: F.array_join(F.filter("inside", keep)["digest"], "")
        step = F.struct(side(lambda m: m["high"] <= low).alias("left"), side(lambda m: m["low"] > low).alias("right"))
        holders = parents.select("part", F.col("bucket").alias("holder"), F.col("members").alias("inside"), *handed)
        return nodes.withColumn("holder", F.floor(low / width)).join(holders, ["part", "holder"]).withColumn(
            "path", F.concat(F.array(step), "path")).drop("holder", "inside")

    reached = None
    for depth in range(len(levels), -1, -1):
        width, parents = FANOUT ** depth, reached
        nodes = levels[depth - 1].select("part", "n", "low", "bucket", "members") if depth else leaves
        # Parts whose top is on this level get their path from the tree above.
        reached = nodes.where((F.col("n") <= width) & (F.col("n") > width // FANOUT)).join(top, "part")
        if parents is not None:
            reached = reached.unionByName(attached(nodes.where(F.col("n") > width), parents, width * FANOUT))
    return reached


def hash_tree(records: DataFrame, part: str, order: str, digest: str = "digest") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path`` of the tree over their ``digest``.

    Records are ordered by ``order``, ties by ``digest``; nulls come first, and
    a null ``part`` is a part of its own, the first one.  Repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    held = [c for c in records.columns if c != digest]
    label = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    read = durable(records.select(F.struct(*held).alias("record"), F.col(order).alias("place"),
                                  F.col(digest).alias("digest"), label.alias("part")))
    leaves = durable(ranked(read, "place", "digest").drop("place"))
    levels = grow(leaves)
    parts = durable(ranked(tops(leaves, levels).select(F.lit("").alias("part"), F.col("part").alias("of"), "digest"), "of"))
    upper = grow(parts)
    root = tops(parts, upper).agg(F.max("digest")).first()[0]
    summit = parts.select("part").distinct().withColumn("path", F.array().cast(PATH))
    top = with_paths(parts, upper, summit).select(
        F.col("of").alias("part"), F.col("digest").alias("subroot"), "path")
    return with_paths(leaves, levels, top).select(
        "record.*", F.col("digest").alias(digest), "subroot", F.lit(root).cast("string").alias("root"), "path")


def recomputed_root(digest: Column, path: Column) -> Column:
    """The root that follows from a record's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: sha256(F.concat(step["left"], below, step["right"])))


def path_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the record up and left to right."""
    return sha256(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
