"""Every headline number of a full analysis run as one long findings table.

Rows are ``(section, metric, subject, value)``; each section is one small
aggregate unpivoted into that shape, and the sections are unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import jobs

FINDING_COLUMNS = ("section", "metric", "subject", "value")


def long_form(df: DataFrame, section: str, subject: str | None, metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into findings rows; ``subject`` names the row."""
    subj = F.lit("network") if subject is None else F.col(subject).cast("string")
    cast = df.select(subj.alias("subject"), *[F.col(m).cast("double").alias(m) for m in metrics])
    out = cast.unpivot(["subject"], list(metrics), "metric", "value")
    return out.select(F.lit(section).alias("section"), "metric", "subject", "value")


def findings_report(spark: SparkSession, data_dir: str, with_tests: bool = True) -> DataFrame:
    """Headline numbers of every section; the sections share the clean incidents and one set of day-level tables."""
    with jobs.shared_analysis(spark, data_dir, store_incidents=True):
        return _sections(spark, data_dir, with_tests)


def _sections(spark: SparkSession, data_dir: str, with_tests: bool) -> DataFrame:
    parts = [
        long_form(jobs.dataset_snapshot(spark, data_dir), "dataset", None,
                  ["incident_rows", "multi_line_share"]),
        long_form(jobs.hypothesis_suite(spark, data_dir), "hypotheses", "hypothesis_id", ["value"]),
        long_form(jobs.rush_hour_share(spark, data_dir), "rush_hours", None,
                  ["weekday_incidents", "am_rush_share", "pm_rush_share", "peak_hour"]),
        long_form(jobs.month_of_year_means(spark, data_dir), "seasonality", "month",
                  ["mean_incidents_per_day"]),
        long_form(jobs.era_means(spark, data_dir), "eras", "era", ["day_count", "mean_incidents_per_day"]),
        long_form(jobs.line_concentration(spark, data_dir), "lines", "line_name",
                  ["incident_count", "disruption_min", "incident_share"]),
        long_form(jobs.duration_profile(spark, data_dir), "durations", "segment",
                  ["median_min", "mean_min", "row_count"]),
        long_form(jobs.cause_breakdown(spark, data_dir), "causes", "cause", ["incident_count"]),
        long_form(jobs.cause_trend(spark, data_dir), "cause_trend", "cause",
                  ["count_first", "count_last", "share_first", "share_last"]),
        long_form(jobs.cause_weather_matrix(spark, data_dir).withColumn(
            "subject", F.concat_ws(" / ", "cause", "weather_label")), "cause_weather", "subject", ["lift"]),
        long_form(jobs.lagged_lifts(spark, data_dir), "snow_lags", "lag", ["lift"]),
        long_form(jobs.calendar_lifts(spark, data_dir), "calendar", "flag", ["lift", "flag_days"]),
        long_form(jobs.per_event_lift(spark, data_dir), "events", "event_name", ["lift", "event_days"]),
        long_form(jobs.activity_effect(spark, data_dir), "activity", None, ["ratio", "r"]),
        long_form(jobs.reliability_index(spark, data_dir), "reliability", None,
                  ["score", "baseline_incidents", "baseline_disruption_min"]),
        long_form(jobs.reliability_by_year(spark, data_dir), "reliability_by_year", "year",
                  ["reliability_score", "day_count"]),
        long_form(jobs.flat_forecast(spark, data_dir, horizon_days=1), "forecast", None,
                  ["forecast_incident_count"]),
        long_form(jobs.complaint_incident_correlation(spark, data_dir), "requests", None, ["pairs", "r"]),
        long_form(jobs.request_yearly_summary(spark, data_dir), "requests_by_year", "year",
                  ["mean_daily_complaints", "mean_daily_incidents", "complaint_to_incident_ratio"]),
        long_form(jobs.survey_change(spark, data_dir), "rider_survey", None,
                  ["first_value", "last_value", "change"]),
        long_form(jobs.quality_gate(spark, data_dir).withColumn("passed_value", F.col("passed").cast("int")),
                  "quality", "check", ["passed_value", "observed"]),
    ]
    if with_tests:
        parts.append(long_form(jobs.significance_table(spark, data_dir), "significance", "comparison_id",
                               ["lift", "ci_low", "ci_high", "p_value"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
