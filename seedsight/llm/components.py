"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsight.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for
    each node of ``links`` (columns ``a``, ``b``).

    Every round ties each node's neighbours to the smallest of them, first the
    larger ones and then the smaller ones.  Rounds grow with the logarithm of
    the graph and end when nothing changes.  Rows with a null are ignored."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a")
        edges = saved(small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                      .union(root).distinct(), "links")
        # equal edges give equal sums; every round before the last lowers some
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
