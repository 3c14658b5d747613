"""Connected components of a table of links, by rounds of contraction that each shrink the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` for every node of `links` (columns `a`, `b`); nodes are connected when their roots are equal.

    In each round every node joins the neighbour (or itself) that comes first in a random order
    drawn anew, and links inside a merged node go. So a constant share of the nodes goes each
    round, whatever the shape of the graph. No node's links are gathered in one place: smallest
    neighbours are aggregated, and the joins have one row per node on one side.
    """
    links = stored(links.where("a <> b"), "components")
    rounds = []
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node), node.alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("first"))
        first = first.select("node", F.least(order(F.col("node")), "first")["node"].alias("to"))
        rounds.append(first := stored(first, "components"))
        for end in ("a", "b"):
            links = links.join(first.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop().withColumnRenamed("to", "root")
    for earlier in reversed(rounds):
        after = roots.withColumnRenamed("node", "to")
        roots = earlier.join(after, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
        roots = stored(roots, "components")
    return roots
