"""Daily incidents forecast a month ahead from season, weekday, calendar and weather."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAGS = ("snow_day_flag", "snow_or_prev_flag", "heavy_rain_flag", "cold_snap_flag", "freeze_thaw_flag", "is_holiday", "is_major_event", "is_home_game")
#: The level before a month is the mean of this many rows, here and in the flat forecast.
LEVEL_ROWS = 28
SCHEMA = "date date, incident_count long, flat_count double, forecast_count double"


def _terms(days: pd.DataFrame) -> np.ndarray:
    """What is known of each day: weekday, time of year, conditions and temperature."""
    date = pd.to_datetime(days["date"])
    angle = 2 * np.pi * date.dt.dayofyear.to_numpy()[:, None] / 365.25 * np.arange(1, 4)
    cold = -days["max_temp_c"].astype(float).fillna(10).to_numpy()[:, None] / 20
    weekday = date.dt.dayofweek.to_numpy()[:, None] == np.arange(7)
    return np.hstack([weekday, np.sin(angle), np.cos(angle), days[list(FLAGS)].fillna(False).to_numpy(float), cold])


def _expected(known: pd.DataFrame, ahead: pd.DataFrame, half_life: float = 1460.0, ridge: float = 5.0, steps: int = 12) -> np.ndarray:
    """Expected counts of the days ``ahead`` by Poisson regression on the known days, of which older ones weigh less.

    Each 91 days have a level of their own, so that lasting changes are not taken for effects of conditions. The
    level of the days ahead is what the last known days had beyond their conditions.
    """
    x, y = _terms(known), known["incident_count"].to_numpy(float)
    age = (pd.to_datetime(known["date"]).max() - pd.to_datetime(known["date"])).dt.days.to_numpy()
    weight = 0.5 ** (age / half_life)
    level = np.log(max(np.average(y, weights=weight), 1e-3))
    quarter = age // 91
    x_all = np.hstack([x, quarter[:, None] == np.arange(quarter.max() + 1)])
    b = np.zeros(x_all.shape[1])
    for _ in range(steps):
        rate = np.exp(np.clip(level + x_all @ b, -20, 20))
        information = (x_all.T * (weight * rate)) @ x_all + ridge * np.eye(len(b))
        b += np.clip(np.linalg.solve(information, x_all.T @ (weight * (y - rate)) - ridge * b), -1, 1)
    b = b[:x.shape[1]]
    shape = np.exp(np.clip(level + x @ b, -20, 20))
    recent = 0.5 ** (age / LEVEL_ROWS)
    return np.exp(np.clip(level + _terms(ahead) @ b, -20, 20)) * (recent @ y + 1e-6) / (recent @ shape + 1e-6)


def conditions_forecast(days: DataFrame, first_after: int = 730) -> DataFrame:
    """Forecasts of every month that begins ``first_after`` days or more after the first date, beside the flat one.

    ``days`` has date, incident_count, rolling_mean, max_temp_c and :data:`FLAGS`. Each month is a group of its
    own, with its days and all before them; a group is no longer than the series. Only the counts of earlier
    months are used.
    """
    first, last = days.agg(F.min("date"), F.max("date")).first()
    later = F.explode(F.sequence(F.trunc("date", "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))).alias("month")
    months = days.select(F.trunc("date", "month").alias("month")).distinct().where(F.datediff("month", F.lit(first)) >= first_after)

    def of_month(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        known, ahead = (rows[(rows["date"] >= rows["month"]) == later] for later in (False, True))
        return pd.DataFrame({"date": ahead["date"], "incident_count": ahead["incident_count"],
                             "flat_count": known["rolling_mean"].iloc[-1], "forecast_count": _expected(known, ahead)})

    return days.select("*", later).join(months, "month").groupBy("month").applyInPandas(of_month, SCHEMA)
