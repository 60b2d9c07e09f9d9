"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import written


def component_ids(edges: DataFrame) -> DataFrame:
    """(node, component): each node's smallest reachable node, for nodes that have an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops do not matter.
    Every round hangs each node's neighbours on the smallest of them (first the larger
    neighbours, then all smaller ones), until the edges form stars around the smallest nodes.
    Rounds grow with the logarithm of the graph's width. A node with very many neighbours costs
    no more than its edges: minima are combined before the shuffle, and joins can be split.
    """
    stars = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        hung = written(smaller.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                      F.col("low").alias("b")).where("a <> b").distinct(), "edges")
        if _same(stars, hung):
            return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                hung.select("b", "b").distinct())
        stars = hung


def _same(left: DataFrame, right: DataFrame) -> bool:
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())

    return summary(left) == summary(right)
