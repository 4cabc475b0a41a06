"""Connected components of a link table by repeated random contraction.

In each round every node joins the neighbour (or itself) that comes first in
a fresh pseudo-random order, and links between joined nodes vanish.  A
constant share of the nodes is expected to disappear per round whatever the
shape of the graph, chains and stars included, so the number of rounds grows
with the logarithm of its size.  Links stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.sinks.files import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link.

    Directions, repeated links, loops and links with a null end do not matter;
    a node that has only such loops is left out.
    """
    pairs = links.select(F.col(f"`{a}`").alias("a"), F.col(f"`{b}`").alias("b")).where("a <> b")
    pairs = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not pairs.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node), node.alias("node"))
        joined = stored(
            pairs.groupBy(F.col("a").alias("node"))
            .agg(F.min(order(F.col("b"))).alias("nearest"))
            .select("node", F.least("nearest", order(F.col("node"))).getField("node").alias("root")),
            "contracted_nodes")
        rounds.append(joined)
        ends = [joined.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
        pairs = stored(pairs.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
                        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not rounds:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rooted = rounds.pop()
    while rounds:
        later = rooted.select(F.col("node").alias("root"), F.col("root").alias("last_root"))
        rooted = rounds.pop().join(later, "root", "left").select(
            "node", F.coalesce("last_root", "root").alias("root"))
    rooted = stored(rooted, "rooted_nodes")
    names = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return rooted.join(names, "root").select("node", "component")
