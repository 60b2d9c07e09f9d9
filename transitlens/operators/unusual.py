"""Days that stand out from the same weekday in the weeks around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_of(values: Column) -> Column:
    """The median of an array of numbers, of two middle ones their mean."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(n / 2).cast("int") + 1)) / 2


def unusual_days(daily: DataFrame, weeks: int = 8, least_days: int = 8, score: float = 3.0) -> DataFrame:
    """(date, incident_count, expected_count, score) of days at least ``score`` spreads off what is usual.

    Usual is the median of the same weekday up to ``weeks`` weeks before and after, the day itself
    left out; days with fewer than ``least_days`` of these are not judged. The spread is the larger of
    the usual deviation from the median and what chance alone gives a count.
    """
    others = daily.select(F.explode(F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w])).alias("away"),
                          F.col("date").alias("_of"), F.col("incident_count").cast("double").alias("other"))
    around = (others.groupBy(F.date_add("_of", F.col("away")).alias("date")).agg(F.collect_list("other").alias("others"))
              .where(F.size("others") >= least_days).withColumn("expected_count", median_of(F.col("others"))))
    deviation = median_of(F.transform("others", lambda x: F.abs(x - F.col("expected_count"))))
    spread = F.greatest(F.sqrt("expected_count"), 1.4826 * deviation)
    judged = daily.join(around.withColumn("spread", spread), "date")
    return (judged.withColumn("score", (F.col("incident_count") - F.col("expected_count")) / F.col("spread"))
            .where(F.abs("score") >= score).select("date", "incident_count", "expected_count", "score"))
