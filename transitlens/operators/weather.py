"""Weather context of the daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import WEATHER_FLAGS

FLAG_COLUMNS = tuple(WEATHER_FLAGS)


def daily_with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily facts left-joined to weather; days without observation keep NULLs.

    The weather table has one row per calendar day, so it is broadcast.
    """
    return daily.join(F.broadcast(weather), "date", "left")


def day_flags(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Per daily row, the four weather flags, false without observation."""
    j = daily_with_weather(daily, weather.select("date", *FLAG_COLUMNS))
    return j.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in FLAG_COLUMNS})


def flag_or_previous(flag: str, keys: Sequence[str] = ()) -> F.Column:
    """This row's flag OR the previous row's in date order (rows, not calendar days)."""
    w = Window.partitionBy(*keys).orderBy("date")
    return F.col(flag) | F.lag(flag, 1, False).over(w)


def lagged_flag(flag: str, k: int, keys: Sequence[str] = ()) -> F.Column:
    """The flag ``k`` rows earlier; false for the first ``k`` rows."""
    if k == 0:
        return F.col(flag)
    w = Window.partitionBy(*keys).orderBy("date")
    return F.lag(flag, k, False).over(w)


def weather_lookup(trimmed: DataFrame, weather: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per trimmed date: four non-NULL flags, snow today-or-previous-row, any flag, measures."""
    j = daily_with_weather(
        trimmed.select(*keys, "date"),
        weather.select("date", *FLAG_COLUMNS, "max_temp_c", "min_temp_c",
                       "total_precip_mm", "total_snow_cm"),
    ).withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in FLAG_COLUMNS})
    j = j.withColumn("snow_or_prev_flag", flag_or_previous("snow_day_flag", keys))
    return j.select(
        *keys, "date", *FLAG_COLUMNS, "snow_or_prev_flag",
        (F.col("snow_or_prev_flag") | F.col("heavy_rain_flag") | F.col("cold_snap_flag")
         | F.col("freeze_thaw_flag")).alias("any_weather_flag"),
        "max_temp_c", "min_temp_c", "total_precip_mm", "total_snow_cm",
    )
