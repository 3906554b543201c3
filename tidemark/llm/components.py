"""Connected components of a graph given as links, by randomised contraction.

In each round every node goes to the neighbour (or itself) that comes first in a random order, and
the links are rewritten between those representatives. A round leaves a constant share of the
nodes in expectation, so the number of rounds grows with the logarithm of the longest component.
Two rounds in a row use the same order, which ends stars of any size at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root): the same root for all nodes that a chain of links joins.

    ``links`` has two long columns, ``a`` and ``b``. Only nodes with a link to another node are
    returned; links from a node to itself, repeated links and links with NULL are harmless.
    """
    both = links.select("a", "b").where("a <> b")
    both = saved(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    steps: list[DataFrame] = []
    while not both.isEmpty():
        near, own = (F.struct(F.xxhash64(end, F.lit(len(steps) // 2)).alias("order"), F.col(end).alias("node")) for end in "ba")
        first = both.groupBy("a").agg(F.min(F.least(near, own))["node"].alias("root"))
        steps.append(saved(first.withColumnRenamed("a", "node")))
        for end in ("a", "b"):
            to = steps[-1].select(F.col("node").alias(end), F.col("root").alias("to"))
            both = both.join(to, end).drop(end).withColumnRenamed("to", end)
        both = saved(both.select("a", "b").where("a <> b").distinct())
    if not steps:
        return both.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def onward(found: DataFrame, step: DataFrame) -> DataFrame:
        """A representative that had no link left in a later round is the root."""
        later = step.select(F.col("node").alias("root"), F.col("root").alias("to"))
        return found.join(later, "root", "left").select("node", F.coalesce("to", "root").alias("root"))

    return reduce(onward, steps)
