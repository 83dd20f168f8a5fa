"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored


def _parents(links: DataFrame) -> DataFrame:
    """(node, parent): for each node, the first in a random order of itself and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    return both.groupBy("a").agg(F.min(order("b")).alias("n")).select(
        F.col("a").alias("node"), F.least("n", order("a"))["id"].alias("parent")
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long): the smallest node it reaches.

    Each pass hangs every node under its first neighbour in a random order and
    replaces the links by those between parents, so the graph shrinks by a
    constant factor until no link is left. A node's neighbours are only ever
    aggregated, never gathered. Links from a node to itself give it a
    component of its own; links with a NULL end are ignored; no links, no rows.
    """
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct(), "links")
    passes = []
    while not passes or not links.isEmpty():
        up = stored(_parents(links), "parents")
        passes.append(up)
        ends = [up.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_up")) for c in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b")
        links = stored(
            moved.select(F.greatest("a_up", "b_up").alias("a"), F.least("a_up", "b_up").alias("b")).where("a <> b").distinct(),
            "links",
        )
    found = passes[0]
    for up in passes[1:]:
        then = up.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        found = found.join(then, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
    found = stored(found, "roots")
    least = found.groupBy("parent").agg(F.min("node").alias("component"))
    return found.join(least, "parent").select("node", "component")
