"""Slice queries: filter incidents by line, cause, period, weather and calendar.

Date-level conditions become semi and anti joins of the incident rows against
the sets of qualifying dates; those sets have at most one row per day, and
Spark picks the join from their stored size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, OTHER_CAUSE, AnalysisConfig
from transitlens.operators.facts import with_cause

WEATHER_OPTIONS: dict[str, str] = {
    "Snow": "snow_or_prev_flag",
    "Heavy rain": "heavy_rain_flag",
    "Cold snap": "cold_snap_flag",
    "Freeze-thaw": "freeze_thaw_flag",
    "Any flag": "any_weather_flag",
}

CALENDAR_OPTIONS: dict[str, str] = {
    "Holiday": "is_holiday",
    "Weekend": "is_weekend",
    "Home game": "is_home_game",
    "Any event": "is_major_event",
}

SLICE_COLUMNS = ("incident_id", "date", "line_name", "cause_primary", "duration_min")


@dataclass(frozen=True)
class Slice:
    """One slice selection. ``None`` years or months mean all; an empty list selects nothing."""

    line: str = "All"
    cause: str = "All"
    years: Sequence[int] | None = None
    months: Sequence[int] | None = None
    weather: str = "All"
    calendar: str = "All days"
    event: str = ""


def _weather_filter(df: DataFrame, lookup: DataFrame, option: str) -> DataFrame:
    if option in WEATHER_OPTIONS:
        days = lookup.where(F.col(WEATHER_OPTIONS[option])).select("date")
        return df.join(days, "date", "left_semi")
    if option == "No flag":
        flagged = lookup.where(F.col("any_weather_flag")).select("date")
        return df.join(flagged, "date", "left_anti")
    return df


def _calendar_filter(df: DataFrame, lookup: DataFrame, option: str, event: str) -> DataFrame:
    if option in CALENDAR_OPTIONS:
        df = df.join(lookup.where(F.col(CALENDAR_OPTIONS[option])).select("date"),
                     "date", "left_semi")
    elif option == "Weekday":
        df = df.join(lookup.where(F.col("is_weekend")).select("date"), "date", "left_anti")
    elif option == "No event":
        df = df.join(lookup.where(~F.col("is_major_event")).select("date"),
                     "date", "left_semi")
    if event:
        df = df.join(lookup.where(F.col("event_name").contains(event)).select("date"),
                     "date", "left_semi")
    return df


def _period_predicate(sel: Slice) -> Column:
    pred = F.lit(True)
    if sel.years is not None:
        pred = pred & F.year("date").isin(*list(sel.years)) if sel.years else F.lit(False)
    if sel.months is not None:
        pred = pred & F.month("date").isin(*list(sel.months)) if sel.months else F.lit(False)
    return pred


def date_filters(df: DataFrame, weather_lookup: DataFrame, calendar_lookup: DataFrame,
                 sel: Slice) -> DataFrame:
    """Apply the year, month, weather, calendar and event conditions to dated rows."""
    df = df.where(_period_predicate(sel))
    df = _weather_filter(df, weather_lookup, sel.weather)
    return _calendar_filter(df, calendar_lookup, sel.calendar, sel.event)


def filter_incidents(incidents: DataFrame, weather_lookup: DataFrame, calendar_lookup: DataFrame,
                     sel: Slice, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents passing every condition of the slice (repeated rows stay)."""
    df = incidents
    if sel.line != "All":
        df = df.where(F.col("line_name") == sel.line)
    if sel.cause != "All":
        df = with_cause(df, config, others=OTHER_CAUSE).where(F.col("cause") == sel.cause)
    return date_filters(df, weather_lookup, calendar_lookup, sel).select(*SLICE_COLUMNS)


def qualifying_days(daily: DataFrame, weather_lookup: DataFrame, calendar_lookup: DataFrame,
                    sel: Slice) -> DataFrame:
    """Fact dates passing the date-level conditions: the denominator of per-day rates."""
    return date_filters(daily.select("date"), weather_lookup, calendar_lookup, sel).distinct()


def slice_summary(filtered: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Incidents, active days, qualifying days and the two per-day means of a slice."""
    n_days = qualifying.select(F.count(F.lit(1))).scalar()
    s = filtered.agg(F.count(F.lit(1)).alias("incidents"),
                     F.count_distinct("date").alias("days_with_incidents"))
    return s.select(
        "incidents", "days_with_incidents", n_days.alias("qualifying_days"),
        F.coalesce(F.try_divide(F.col("incidents"), F.col("days_with_incidents")), F.lit(0.0)
                   ).cast("double").alias("mean_per_active_day"),
        F.coalesce(F.try_divide(F.col("incidents"), n_days), F.lit(0.0)
                   ).cast("double").alias("mean_per_qualifying_day"),
    )


def incidents_with_context(incidents: DataFrame, weather_lookup: DataFrame,
                           calendar_lookup: DataFrame) -> DataFrame:
    """Each incident with its day's weather and calendar context."""
    wx = weather_lookup.select("date", "snow_or_prev_flag", "any_weather_flag", "total_snow_cm",
                               "max_temp_c")
    cal = calendar_lookup.select("date", "is_holiday", "is_major_event", "is_home_game", "event_name")
    return (incidents.select(*SLICE_COLUMNS)
            .join(wx, "date", "left")
            .join(cal, "date", "left")
            .select("incident_id", "date", "line_name", "cause_primary", "duration_min",
                    "snow_or_prev_flag", "any_weather_flag", "total_snow_cm", "max_temp_c",
                    "is_holiday", "is_major_event", "is_home_game", "event_name"))


def incident_sample(filtered: DataFrame, weather_lookup: DataFrame, calendar_lookup: DataFrame,
                    n: int = 200) -> DataFrame:
    """The first ``n`` slice rows by date and id, with holiday, event and weather flags."""
    order = [F.col(c).asc_nulls_last() for c in SLICE_COLUMNS[1:2]] + [
        F.col("incident_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("line_name", "cause_primary", "duration_min")]
    head = filtered.orderBy(*order).limit(n)
    j = (head.join(calendar_lookup.select("date", "is_holiday", "is_major_event"),
                   "date", "left")
         .join(weather_lookup.select("date", "any_weather_flag"), "date", "left"))
    return j.select(*SLICE_COLUMNS, "is_holiday", "is_major_event", "any_weather_flag")


def slice_facts(incidents: DataFrame, weather_lookup: DataFrame, calendar_lookup: DataFrame,
                config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents per date, line and cause with the day's conditions, so that any slice is a sum over days."""
    counts = (with_cause(incidents, config, others=OTHER_CAUSE).groupBy("date", "line_name", "cause")
              .agg(F.count(F.lit(1)).alias("incident_count"), F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("disruption_min"),
                   F.count("duration_min").alias("timed_count")))
    return (counts.join(weather_lookup.select("date", *WEATHER_OPTIONS.values()), "date", "left")
            .join(calendar_lookup.select("date", "is_holiday", "is_weekend", "is_major_event", "is_home_game", "event_name"), "date", "left"))
