"""Trailing means, a flat baseline forecast and the seasonally adjusted reliability score.

All operators here read a daily series (one row per date and key), so windows
and medians run over days, never over incident rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean_daily(trimmed: DataFrame, window_rows: int = 28, min_rows: int = 7,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Mean of this row and up to ``window_rows - 1`` earlier rows; NULL under ``min_rows``."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window_rows - 1), 0)
    n = F.count(F.lit(1)).over(w)
    return trimmed.select(*keys, "date", "incident_count",
                          F.when(n >= min_rows, F.avg("incident_count").over(w)).alias("rolling_mean"))


def flat_forecast(rolling: DataFrame, horizon_days: int = 7, keys: Sequence[str] = ()) -> DataFrame:
    """The last trailing mean for each of the next ``horizon_days`` dates; no rows without a last date."""
    last = rolling.groupBy(*keys).agg(
        F.max("date").alias("_last"),
        F.max_by("rolling_mean", "date").alias("forecast_incident_count")).where(F.col("_last").isNotNull())
    return last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_k"),
        "_last", "forecast_incident_count",
    ).select(*keys, F.date_add("_last", F.col("_k")).alias("date"), "forecast_incident_count",
             F.lit("trailing_28_row_mean").alias("method"))


def reliability_daily(trimmed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day score against same-calendar-month medians of incidents and minutes.

    ``100 - 50 max(n/base_n - 1, 0) - 50 max(min/base_min - 1, 0)``, clipped to
    0-100 and rounded to one decimal. A zero monthly median voids the series.
    The monthly medians are window aggregates over (keys, month) of the daily
    rows, so the series is computed once rather than once per join side.
    """
    by_month = Window.partitionBy(*keys, "month")
    j = trimmed.withColumn("month", F.month("date")).withColumns({
        "baseline_incidents": F.median("incident_count").over(by_month),
        "baseline_disruption_min": F.median("total_disruption_min").over(by_month),
    })
    ok = F.min(F.least("baseline_incidents", "baseline_disruption_min")).over(Window.partitionBy(*keys)) > 0
    raw = (F.lit(100.0)
           - 50 * F.greatest(F.col("incident_count") / F.col("baseline_incidents") - 1, F.lit(0.0))
           - 50 * F.greatest(F.col("total_disruption_min") / F.col("baseline_disruption_min") - 1, F.lit(0.0)))
    score = F.bround(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 1)
    return j.withColumn("_ok", ok).where("_ok").select(
        *keys, "date", "month", "incident_count", "baseline_incidents", "total_disruption_min",
        "baseline_disruption_min", score.alias("reliability_score"))


def _mean_of_tenths(col: str):
    """Mean of one-decimal scores computed on integer tenths, so it is order independent."""
    return F.avg(F.round(F.col(col) * 10).cast("long")) / 10


def reliability_index(scored: DataFrame) -> DataFrame:
    """Mean day score (one decimal) and the median of each baseline; 0 when empty."""
    return scored.agg(
        F.coalesce(F.bround(_mean_of_tenths("reliability_score"), 1), F.lit(0.0)).alias("score"),
        F.coalesce(F.median("baseline_incidents"), F.lit(0.0)).alias("baseline_incidents"),
        F.coalesce(F.median("baseline_disruption_min"), F.lit(0.0)).alias("baseline_disruption_min"),
    )


def reliability_by_year(scored: DataFrame, min_days: int = 300) -> DataFrame:
    """Mean day score per year, its day count and whether it is a complete year."""
    return scored.groupBy(F.year("date").alias("year")).agg(
        F.bround(_mean_of_tenths("reliability_score"), 1).alias("reliability_score"),
        F.count(F.lit(1)).alias("day_count"),
    ).withColumn("is_complete_year", F.col("day_count") >= min_days)


def best_worst_year(by_year: DataFrame) -> DataFrame:
    """Best and worst year among complete years (all years if none is), and the partial years."""
    w = Window.partitionBy()
    any_complete = F.max(F.col("is_complete_year").cast("int")).over(w) == 1
    cand = by_year.withColumn("_cand", F.col("is_complete_year") | ~any_complete)
    c = cand.where("_cand")
    best = c.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("reliability_score").desc_nulls_last(), "year"))).where("_r = 1")
    worst = c.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("reliability_score").asc_nulls_last(), "year"))).where("_r = 1")
    partial = by_year.where(~F.col("is_complete_year"))
    cols = ["year", "reliability_score"]
    return (best.select(F.lit("best").alias("kind"), *cols)
            .unionByName(worst.select(F.lit("worst").alias("kind"), *cols))
            .unionByName(partial.select(F.lit("partial").alias("kind"), *cols)))


def recent_days(trimmed: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` latest rows of the daily series."""
    return trimmed.orderBy(F.col("date").desc()).limit(n).select(
        "date", "incident_count", "total_disruption_min")


def recent_years(daily: DataFrame, n_years: int = 3) -> DataFrame:
    """Rows of the daily series in its latest ``n_years`` calendar years present."""
    rank = F.dense_rank().over(Window.orderBy(F.year("date").desc()))
    return daily.withColumn("_rank", rank).where(F.col("_rank") <= n_years).drop("_rank")
