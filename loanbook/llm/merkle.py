"""Merkle trees over the rows of a table, with a proof for every row.

Each row's digest is a leaf. Leaves of one tree stand in the order of a key, every
``fanout`` consecutive ones become their parent, and so on up to a root; the roots
of all trees form one more tree. Whoever holds the last root can tell from a row and
its proof, the digests beside its path, whether the row still is what it was.

A tree grows by blocks: one shuffle brings a block of consecutive nodes together,
and for each level conditional aggregates spread the children of a parent into
``fanout`` columns. All of them joined make the parent's digest; without the row's
own slot they are its siblings. The blocks' tops are the nodes of the next pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: A block holds at most so many nodes.
BLOCK_NODES = 1024
NO_PATH = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(*values: Column) -> Column:
    """SHA-256 in hex of all ``values``: ``-`` for NULL, else the length in bytes, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with place, from 0 in each tree by ``order`` (NULL first), and size, the nodes of the tree.

    Rows are cut into ranges of equal size, also among equal rows, and numbered by
    the sums of the ranges before them, so a large tree needs no task of its own.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ranges = nodes.withColumn("spread", F.rand(1)).repartitionByRange(*by, "spread").sortWithinPartitions(*by)
    ranges = ranges.drop("spread").withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    ranges = stored(ranges, "ordered-nodes")
    tree = Window.partitionBy("tree")
    sums = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("of"), F.col("part").alias("in"), (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    found = ranges.join(sums, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("of", "in", "shift", "part", "at")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with block, top (the digest of the node ``levels`` above) and path (what is beside the way there)."""
    above = lambda level: F.expr(f"place div {fanout**level}")
    nodes = nodes.withColumn("block", above(levels)).repartition("tree", "block")
    nodes = nodes.withColumns({f"up_{n}": above(n) for n in range(1, levels)} | {"top": F.col("digest"), "path": F.expr(NO_PATH)})
    for level in range(levels):
        # Each level's keys start those of the level before, so the first sort serves all.
        parent = Window.partitionBy("tree", "block", *(f"up_{n}" for n in range(levels - 1, level, -1)))
        slot, many = above(level) % fanout, F.col("size") > fanout**level
        slots = [f"slot_{n}" for n in range(fanout)]
        nodes = nodes.withColumns({c: F.max(F.when(slot == n, F.col("top"))).over(parent) for n, c in enumerate(slots)})
        beside = F.struct(
            F.concat_ws("", *(F.when(slot > n, F.col(c)) for n, c in enumerate(slots))).alias("before"),
            F.concat_ws("", *(F.when(slot < n, F.col(c)) for n, c in enumerate(slots))).alias("after"),
        )
        nodes = nodes.withColumns(
            {"path": F.when(many, F.array_append("path", beside)).otherwise(F.col("path")), "top": F.when(many, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top"))}
        ).drop(*slots)
    return nodes.drop(*(f"up_{n}" for n in range(1, levels)))


def _grown(nodes: DataFrame, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, place, size, digest and others) with what ``finish`` adds to the trees' tops, and the path to there."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    climbed, span = stored(_climbed(nodes, fanout, levels), "branches"), fanout**levels
    tops = climbed.where(F.col("place") % span == 0).select(
        "tree", F.col("block").alias("place"), F.expr(f"(size + {span - 1}) div {span}").alias("size"), F.col("top").alias("digest")
    )
    largest = tops.agg(F.max("size")).first()[0] or 1
    upper = finish(tops) if largest == 1 else _grown(tops, fanout, finish)
    upper = upper.drop("size", "digest").withColumnsRenamed({"tree": "of", "place": "in", "path": "upper"})
    found = climbed.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return found.withColumn("path", F.concat("path", "upper")).drop("of", "in", "upper", "block", "top")


def proven(rows: DataFrame, tree: str, key: str, recorded: Column, found: Column, fanout: int = 2) -> DataFrame:
    """A proof for each of ``rows``, and whether the row as ``found`` still fits the root made of those ``recorded``.

    Both are digests. Rows with one value of ``tree`` form a tree in the order of
    ``key``; their trees follow in the order of that value. NULL comes first in both and
    is a value like others. Rows of equal key follow by their digests; exact repeats
    are leaves of their own. Returns ``key``, leaf, subroot (of the row's tree), root,
    path (from the leaf up, the digests before and after the node on each level),
    folded_root (made of the found digest and the path) and verified. Other columns go.
    """
    leaves = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), recorded.alias("digest"), found.alias("found"))
    leaves = numbered(stored(leaves, "leaves"), "key", "digest", "found")

    whole = lambda tops: tops.select("tree", "place", F.col("digest").alias("root"), F.expr(NO_PATH).alias("path"))

    def joined(tops: DataFrame) -> DataFrame:
        """The trees' own tops as nodes of the last tree."""
        names = stored(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), "subroots")
        found = _grown(numbered(names, "name"), fanout, whole)
        return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path")

    folded = F.aggregate("path", F.col("found"), lambda below, beside: F.sha2(F.concat(beside["before"], below, beside["after"]), 256))
    found = _grown(leaves, fanout, joined).withColumn("folded_root", folded)
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
