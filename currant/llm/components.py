"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``);
    nodes have the same root, one of them, if and only if links connect them.

    In each round every node moves to the neighbour with the lowest hash (or
    stays), and links between moved nodes go on.  A constant share of the nodes
    disappears in each round, whatever the graph's shape, so a logarithmic
    number of rounds is enough and the work shrinks with each.  The minimum is
    taken before the shuffle, so a node with very many links is no burden.
    """
    left = stored(links.select("a", "b").where("a != b").distinct(), "links")
    moves = []
    while not left.isEmpty():
        both = left.select(F.col("a").alias("node"), F.col("b").alias("to")).unionByName(left.select(F.col("b").alias("node"), F.col("a").alias("to")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), F.col(c)).alias("rank"), F.col(c).alias("to"))
        lowest = both.groupBy("node").agg(F.min(rank("to")).alias("best"))
        moves.append(stored(lowest.select("node", F.least("best", rank("node"))["to"].alias("to")), "moves"))
        a, b = (moves[-1].select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        left = stored(left.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a != b").distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop().withColumnRenamed("to", "root")
    while moves:
        later = roots.select(F.col("node").alias("to"), F.col("root").alias("later"))
        # A node without links in the later rounds is a root itself.
        roots = moves.pop().join(later, "to", "left").select("node", F.coalesce("later", "to").alias("root"))
    return stored(roots, "components")
