"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.runtime import written


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge (a, b); root is the smallest node that edges lead to.

    In each pass every node learns the smallest root among its neighbours and
    hands it to its own root, then takes over its root's root. Long chains
    therefore shrink by jumps and not by one edge a pass. Edges count both ways.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        seen = both.join(roots.select(F.col("node").alias("b"), F.col("root").alias("other")), "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        offers = roots.join(seen, "node").select("node", "root", F.least("root", "other").alias("low"))
        # A node's own offer, and the best one that any member makes to its root.
        given = offers.select("node", "low").union(offers.select("root", "low")).groupBy("node").agg(F.min("low").alias("low"))
        given = written(given, "offers")
        jumped = given.join(given.select(F.col("node").alias("low"), F.col("low").alias("next")), "low").select("node", F.least("low", "next").alias("root"))
        now = written(jumped, "roots")
        if now.join(roots.withColumnRenamed("root", "before"), "node").where("root <> before").isEmpty():
            return now
        roots = now
