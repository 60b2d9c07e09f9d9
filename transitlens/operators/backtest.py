"""How far forecasts of daily incidents would have been off over the whole history."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 7
#: Shares of each new observation that the level and the weekday pattern may take up.
LEVEL_SHARES, WEEKDAY_SHARES = (0.02, 0.05, 0.1, 0.2), (0.02, 0.05, 0.1)


def forecast_backtest(rolling: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Errors of repeating the trailing mean, per day ahead, beside repeating last week's same weekday.

    ``rolling`` has date, incident_count and rolling_mean. Only dates that have a row a week earlier
    are compared. A horizon with nothing to compare keeps its row.
    """
    week_ago = rolling.select(F.date_add("date", 7).alias("date"), F.col("incident_count").alias("week_ago"))
    actual = rolling.select("date", "incident_count").join(week_ago, "date")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    forecasts = (rolling.where("rolling_mean is not null").select("date", "rolling_mean", ahead)
                 .select("horizon", F.date_add("date", F.col("horizon")).alias("date"), "rolling_mean"))
    off = F.col("rolling_mean") - F.col("incident_count")
    errors = forecasts.join(actual, "date").groupBy("horizon").agg(
        F.count(F.lit(1)).alias("comparisons"), F.avg(off).alias("mean_error"), F.avg(F.abs(off)).alias("mean_abs_error"),
        F.avg(F.abs(F.col("incident_count") - F.col("week_ago"))).alias("weekday_abs_error"))
    every = rolling.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    return every.join(errors, "horizon", "left").fillna(0, ["comparisons"])


def smoothed_errors(y: np.ndarray, horizon: int = HORIZON, warm_up: int = 56, window: int = 28) -> np.ndarray:
    """(comparisons, smoothed error, flat error) for each day ahead, errors summed.

    A level and a weekday pattern are moved towards each new value. Every day the forecast comes from
    the pair of shares that has predicted the next day best until then, so it never looks ahead.
    """
    shares = np.array(list(itertools.product(LEVEL_SHARES, WEEKDAY_SHARES))).T
    out = np.zeros((horizon, 3))
    if len(y) <= warm_up:
        return out
    start = y[:14]
    level = np.full(shares.shape[1], start.mean())
    pattern = np.repeat((start.reshape(2, 7).mean(0) - start.mean())[:, None], shares.shape[1], axis=1)
    missed = np.zeros(shares.shape[1])
    for t in range(14, len(y)):
        off = y[t] - level - pattern[t % 7]
        missed += off ** 2
        level = level + shares[0] * off
        pattern[t % 7] += shares[1] * off
        if t + 1 < warm_up:
            continue
        best, flat = missed.argmin(), y[t + 1 - window:t + 1].mean()
        for h in range(1, min(horizon, len(y) - 1 - t) + 1):
            forecast = max(level[best] + pattern[(t + h) % 7, best], 0)
            out[h - 1] += 1, abs(forecast - y[t + h]), abs(flat - y[t + h])
    return out


def smoothed_backtest(daily: DataFrame) -> DataFrame:
    """Per series and day ahead, the mean absolute error of seasonal smoothing beside that of the trailing mean.

    ``daily`` has (series, date, incident_count) with a row for every date, 0 included.
    """
    def errors(days: pd.DataFrame) -> pd.DataFrame:
        n, smoothed, flat = smoothed_errors(days.sort_values("date")["incident_count"].to_numpy(float)).T
        some = np.where(n > 0, n, np.nan)
        return pd.DataFrame({"series": days["series"].iloc[0], "horizon": np.arange(1, len(n) + 1), "comparisons": n.astype(int),
                             "smoothed_abs_error": smoothed / some, "flat_abs_error": flat / some})

    return daily.groupBy("series").applyInPandas(
        errors, "series string, horizon int, comparisons long, smoothed_abs_error double, flat_abs_error double")
