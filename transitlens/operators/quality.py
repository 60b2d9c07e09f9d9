"""Data-quality checks of the incident export and the weather file, with a verdict."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.dates import parse_iso_date
from transitlens.functions.text import clean_text


def _rows(df: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Stack (check, observed column, pass predicate) of a one-row aggregate."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.expr(ok).alias("passed"),
                 F.col(obs).cast("double").alias("observed"))
        for name, obs, ok in checks])).alias("c")).select("c.*")


def incident_quality(raw: DataFrame, clean: DataFrame, start: dt.date = dt.date(2019, 1, 1),
                     incident_type: str = "T") -> DataFrame:
    """Train share of the raw export, and clean rows with no date, a negative duration or a date before start."""
    type_col = "incident_type" if "incident_type" in raw.columns else raw.columns[1]
    r = raw.agg(F.try_divide(F.count_if(F.col(f"`{type_col}`") == incident_type),
                             F.count(F.lit(1))).alias("train_share"))
    c = clean.agg(
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("duration_min") < 0).alias("negative"),
        F.count_if(F.col("date") < F.lit(start)).alias("early"),
    )
    return _rows(r, [("train_incidents_present", "train_share", "coalesce(train_share > 0.3, false)")]
                 ).unionByName(_rows(c, [
                     ("clean_dates", "null_dates", "null_dates = 0"),
                     ("non_negative_duration", "negative", "negative = 0"),
                     ("analysis_start_filter", "early", "early = 0"),
                 ]))


def weather_quality(raw_weather: DataFrame) -> DataFrame:
    """Repeated dates (NULL counting as one date) and rows without a valid date, before deduplication."""
    per_date = raw_weather.groupBy(parse_iso_date(clean_text("date")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_date.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeats"),
        F.coalesce(F.sum(F.when(F.col("d").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
    )
    return _rows(agg, [("unique_weather_dates", "repeats", "repeats = 0"),
                       ("weather_dates_present", "missing", "missing = 0")])


def quality_gate(raw: DataFrame, clean: DataFrame, raw_weather: DataFrame,
                 start: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """The six checks and ``all_checks``, whose observed value is the number of failures."""
    checks = incident_quality(raw, clean, start).unionByName(weather_quality(raw_weather))
    verdict = checks.agg(F.count_if(~F.col("passed")).cast("double").alias("observed")).select(
        F.lit("all_checks").alias("check"), (F.col("observed") == 0).alias("passed"), "observed")
    return checks.unionByName(verdict)
