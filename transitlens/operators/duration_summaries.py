"""Percentiles of disruption length from daily summaries that can be combined for any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.facts import line_name_of

#: Sketch size that keeps the rank of a percentile within well under one percentage point.
SKETCH_SIZE = 1600


def duration_summaries(incidents: DataFrame) -> DataFrame:
    """(date, line_id, row_count, durations): a quantile sketch of each line's durations per day."""
    known = incidents.where("line_id is not null and duration_min is not null")
    return known.groupBy("date", "line_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.kll_sketch_agg_double("duration_min", SKETCH_SIZE).alias("durations"))


def duration_percentiles(summaries: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per line and period, how long typical and bad disruptions last, from daily summaries alone.

    Periods are months (``yyyy-MM``), years (``yyyy``) and ``all``.
    """
    periods = F.array(F.date_format("date", "yyyy-MM"), F.date_format("date", "yyyy"), F.lit("all"))
    merged = (summaries.select("line_id", F.explode(periods).alias("period"), "row_count", "durations")
              .groupBy("line_id", "period")
              .agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations")))
    return merged.select(
        "line_id", line_name_of(F.col("line_id"), config).alias("line_name"), "period", "row_count",
        *[F.kll_sketch_get_quantile_double("durations", F.lit(p / 100)).alias(f"p{p}_min") for p in (50, 90, 99)])
