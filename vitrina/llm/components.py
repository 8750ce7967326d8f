"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that the links (``a``, ``b``) name.

    Two nodes have the same root exactly when a path of links joins them. In each round
    every node gives way to the neighbour that comes first in a shuffled order (itself
    included) and the links are redrawn between the nodes that are left, until none is
    left. The order is shuffled anew each time, so even a long chain shrinks by a
    constant factor and the rounds grow with the logarithm of the longest path. A node
    with many links is reduced before the shuffle.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.struct(F.xxhash64(F.col("b"), F.lit(len(steps))).alias("h"), F.col("b"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(len(steps))).alias("h"), F.col("a").alias("b"))
        step = cut_lineage(both.groupBy("a").agg(F.min(rank).alias("best"))
                           .select("a", F.least(F.col("best"), own)["b"].alias("to")))
        steps.append(step)
        links = cut_lineage(links.join(step.select("a", F.col("to").alias("new_a")), "a")
                            .join(step.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
                            .where("new_a <> new_b")
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for step in steps[1:]:
        roots = (roots.join(step, roots["root"] == step["a"], "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return roots
