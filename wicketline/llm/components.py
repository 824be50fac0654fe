"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.storage import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root that hangs on nothing itself."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; the root is its component's smallest node.

    ``links`` has two columns ``a`` and ``b`` in any order. Links are rewritten until every node
    hangs on its root: first each node's larger neighbours are tied to its smallest one, then
    each node's smaller neighbours are. Both steps take a minimum per node with partial results
    before the exchange, and the number of rounds grows with the logarithm of the graph's size.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(),
        "links",
    )
    while not _settled(edges):
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        tied = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        tied = stored(tied, "links")
        lowest = tied.groupBy("node").agg(F.min("root").alias("lowest"))
        below = tied.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        edges = stored(below.union(lowest).distinct(), "links")
    return edges
