"""The dense daily calendar: weekends, holidays, named events and home games.

Every table joined here has at most one row per date of the analysed range, so
its size is bounded by the number of days and it is broadcast to the fact side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = (
    "date", "is_holiday", "holiday_name", "is_weekend", "event_name", "is_major_event",
    "activity_index", "is_home_game", "opponent", "game_type",
)

#: Holidays by month and day, used where no holiday table is given.
FIXED_HOLIDAYS = {
    "01-01": "New Year's Day",
    "06-24": "Saint-Jean-Baptiste Day",
    "07-01": "Canada Day",
    "09-01": "Labour Day (approx)",
    "12-25": "Christmas Day",
    "12-26": "Boxing Day",
}


def event_days(windows: DataFrame) -> DataFrame:
    """Distinct (date, event_name) of inclusive windows; a reversed window gives nothing."""
    return (
        windows.where(F.col("start_date") <= F.col("end_date"))
        .select(F.explode(F.sequence("start_date", "end_date")).alias("date"), "event_name")
        .distinct()
    )


def date_spine(incidents: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Every date from the later of the first incident date and ``start`` to the last."""
    lo = F.min("date") if start is None else F.greatest(F.min("date"), F.lit(start))
    bounds = incidents.agg(lo.alias("lo"), F.max("date").alias("hi"))
    return bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))


def event_labels(days: DataFrame) -> DataFrame:
    """Per date, the sorted distinct event names joined by ``'; '``."""
    return days.groupBy("date").agg(
        F.array_join(F.array_sort(F.collect_set("event_name")), "; ").alias("event_name"))


def calendar_dimension(
    incidents: DataFrame,
    holidays: DataFrame,
    windows: DataFrame,
    games: DataFrame,
    start: dt.date | None = dt.date(2019, 1, 1),
) -> DataFrame:
    """One row per date of the incident range with no NULL column.

    ``activity_index = weekend + 2 * holiday + 3 * major_event`` (0-6); games do
    not count.
    """
    return with_calendar(date_spine(incidents, start), holidays, windows, games)


def fixed_day_holidays(days: DataFrame) -> DataFrame:
    """(date, holiday_name) of the dates that are a fixed-day holiday in every year."""
    name = F.lit(None).cast("string")
    for day, holiday in FIXED_HOLIDAYS.items():
        name = F.when(F.date_format("date", "MM-dd") == day, holiday).otherwise(name)
    return days.select("date", name.alias("holiday_name")).where(F.col("holiday_name").isNotNull())


def with_calendar(dated: DataFrame, holidays: DataFrame, windows: DataFrame, games: DataFrame) -> DataFrame:
    """Every row of ``dated`` with the calendar columns of its date (no NULL flag or name).

    For rows of a dated fact table this equals a left join to the dense calendar
    whenever the dates lie inside its range, without the extra pass over the
    incident log that finds the range. The side tables hold one row per date.
    """
    hol = holidays.groupBy("date").agg(F.min("holiday_name").alias("holiday_name"))
    ev = event_labels(event_days(windows))
    gm = games.select("date", "opponent", "game_type")
    cal = (
        dated.join(F.broadcast(hol), "date", "left")
        .join(F.broadcast(ev), "date", "left")
        .join(F.broadcast(gm), "date", "left")
    )
    is_weekend = F.weekday("date") >= 5
    is_holiday = F.col("holiday_name").isNotNull()
    event_name = F.coalesce(F.col("event_name"), F.lit(""))
    is_major = event_name != ""
    return cal.select(
        "date", *[c for c in dated.columns if c != "date"],
        is_holiday.alias("is_holiday"),
        F.coalesce("holiday_name", F.lit("")).alias("holiday_name"),
        is_weekend.alias("is_weekend"),
        event_name.alias("event_name"),
        is_major.alias("is_major_event"),
        (is_weekend.cast("int") + 2 * is_holiday.cast("int") + 3 * is_major.cast("int"))
        .alias("activity_index"),
        F.col("game_type").isNotNull().alias("is_home_game"),
        F.coalesce("opponent", F.lit("")).alias("opponent"),
        F.coalesce("game_type", F.lit("")).alias("game_type"),
    )


def daily_with_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily facts left-joined to the calendar; the row count is unchanged."""
    return daily.join(F.broadcast(calendar), "date", "left")


def calendar_lookup(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per fact date, non-NULL calendar flags with holiday, event and opponent names."""
    return lookup_columns(daily.select("date").join(F.broadcast(calendar), "date", "left"))


def lookup_columns(j: DataFrame) -> DataFrame:
    """Date, the four calendar flags (false when NULL) and the three names ('' when NULL)."""
    return j.select(
        "date",
        *[F.coalesce(c, F.lit(False)).alias(c)
          for c in ("is_holiday", "is_weekend", "is_major_event", "is_home_game")],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("holiday_name", "event_name", "opponent")],
    )
