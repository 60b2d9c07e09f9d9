"""Service-request and rider-survey context of the incident series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.lifts import pearson

REQUEST_COLUMNS = ("complaint_count", "total_311_count", "information_count")


def daily_with_requests(trimmed: DataFrame, requests: DataFrame) -> DataFrame:
    """Trimmed daily facts with the day's request counts, 0 on days without requests.

    When the request table has no rows at all the three columns are NULL, since
    nothing is then known about requests. The request table has one row per day
    and is broadcast.
    """
    req = requests.select("date", "complaint_count", F.col("total_count").alias("total_311_count"),
                          "information_count")
    j = trimmed.join(F.broadcast(req), "date", "left")
    known = requests.exists()
    return j.select(
        "date", "incident_count", "total_disruption_min",
        *[F.when(known, F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c) for c in REQUEST_COLUMNS],
    )


def guarded_correlation(df: DataFrame, x: str, y: str, min_pairs: int = 30) -> DataFrame:
    """Pearson r of two columns over complete pairs; NULL under ``min_pairs`` or if constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(F.count_if(both).alias("pairs"), pearson(F.col(x), F.col(y)).alias("r")).select(
        "pairs", F.when(F.col("pairs") >= min_pairs, F.col("r")).alias("r"))


def request_yearly_summary(joined: DataFrame) -> DataFrame:
    """Per year, mean daily complaints, mean daily incidents and their ratio."""
    g = joined.groupBy(F.year("date").alias("year")).agg(
        F.avg("complaint_count").alias("mean_daily_complaints"),
        F.avg("incident_count").alias("mean_daily_incidents"))
    return g.withColumn("complaint_to_incident_ratio",
                        F.try_divide(F.col("mean_daily_complaints"), F.col("mean_daily_incidents")))


def request_totals(joined: DataFrame) -> DataFrame:
    """Monthly sums of incidents and complaints, and always an overall row with month ``all``."""
    months = joined.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("incident_count").alias("incident_total"),
        F.sum("complaint_count").alias("complaint_total"),
        F.count(F.lit(1)).alias("days"),
        F.count("complaint_count").alias("known_days"))
    sums = [F.sum(c).alias(c) for c in ("incident_total", "complaint_total")]
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("days", "known_days")]
    overall = months.agg(*sums, *counts).select(F.lit("all").alias("month"), *months.columns[1:])
    return months.unionByName(overall).select(
        "month", "incident_total", "complaint_total", "days",
        F.try_divide("complaint_total", "known_days").alias("complaint_mean_per_day"))


def survey_vs_reliability(survey: DataFrame, by_year: DataFrame) -> DataFrame:
    """Yearly satisfaction beside the yearly reliability score (years present in both)."""
    return survey.select("year", "experience_pct", "metric").join(by_year, "year", "inner").select(
        "year", "experience_pct", "metric", "reliability_score", "day_count", "is_complete_year")


def survey_change(survey: DataFrame) -> DataFrame:
    """First and last yearly satisfaction by year, the change of their integer parts and its direction."""
    g = survey.agg(
        F.min("year").alias("first_year"), F.min_by("experience_pct", "year").alias("first_value"),
        F.max("year").alias("last_year"), F.max_by("experience_pct", "year").alias("last_value"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    change = (F.col("last_value").cast("long") - F.col("first_value").cast("long")).cast("int")
    return g.select(
        F.col("first_year").cast("int").alias("first_year"), "first_value",
        F.col("last_year").cast("int").alias("last_year"), "last_value",
        change.alias("change"),
        F.when(change > 0, "rose").when(change < 0, "fell").otherwise("flat").alias("direction"))
