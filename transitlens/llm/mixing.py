"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected equally often. The expected copies are summed up along
the documents, one offset is added, and a document is emitted once for each whole number that its
stretch of the sum crosses. The documents stand in order of size, so each source also takes
about as many words as it should.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.work_tables import written


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, target): how much each source gives to the mixture.

    The mixture has ``share`` times the size of all documents. Sources in order of name, null last,
    weigh ``weights``, repeating. None gives more than ``most`` times its size; what it cannot give
    goes to the others by their weights. A target is thus the smaller of that limit and one common
    level times the weight; taking the first k sources to reach their limit as full gives a level,
    and the right one is the highest of these.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", "weight", "limit")
    every = Window.partitionBy()
    sources = (docs.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("limit", F.col("source_size") * float(most)).withColumn("fills_at", F.col("limit") / F.col("weight")))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    full, open_ = F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (F.sum("source_size").over(every) * float(share) - full) / open_)
            .select("source", "source_size", F.least("limit", F.max("level").over(every) * F.col("weight")).alias("target")))


def mixed(docs: DataFrame, share: float, weights: tuple[float, ...], most: float, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, size, more) with ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mixture takes the row: the expected number rounded down or up. Equal
    input and ``seed`` give equal copies. Null sources are one source; a source whose documents are
    all empty gives none. Rows that repeat are sampled each by itself. Input columns named like the
    new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "part", "tie", "earlier")
    targets = written(source_targets(docs, share, weights, most), "source-targets")
    order = ["size", "tie", "doc_id"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The sort is global, so one large source spreads over many tasks; ranks continue across them.
    sorted_ = written(docs.withColumn("tie", F.xxhash64("doc_id", F.lit(seed)))
                      .repartitionByRange(partitions, "source", *order).withColumn("part", F.spark_partition_id()), "sorted-by-source")
    parts = (sorted_.groupBy("source", "part").count()
             .withColumn("earlier", F.coalesce(F.sum("count").over(
                 Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count"))
    known = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("of"), F.col("part").alias("at"), "earlier", "source_size", "target")
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy("source", "part").orderBy(*order))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # A multiple of 2**-20, so that adding it to whole numbers is exact.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    return (sorted_.join(known, F.expr("source <=> of and part = at"))
            .withColumn("rank", rank)
            .withColumn("copies", F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset))
            .select(*docs.columns, "source_size", "target", "copies"))
