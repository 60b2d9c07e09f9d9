"""The forecast from conditions: it beats the flat one where conditions matter, and never looks ahead."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from transitlens.operators.conditions_forecast import FLAGS, conditions_forecast
from transitlens.operators.reliability import rolling_mean_daily


def series(spark, n=1100):
    """Invented days: more incidents on weekdays and after snow, and some days without a temperature."""
    rng, rows = np.random.default_rng(2), []
    for i in range(n):
        date = dt.date(2019, 1, 10) + dt.timedelta(i)
        snow = date.month in (12, 1, 2) and rng.random() < 0.2
        count = int(rng.poisson(15 * (0.6 if date.weekday() > 4 else 1) * (1.6 if snow else 1)))
        rows.append((date, count, None if i % 50 == 0 else 5.0, *[bool(snow) and "snow" in f for f in FLAGS]))
    return spark.createDataFrame(rows, f"date date, incident_count long, max_temp_c double, {', '.join(f'{f} boolean' for f in FLAGS)}")


def forecast(days):
    rolling = rolling_mean_daily(days).select("date", "rolling_mean")
    return {r.date: r for r in conditions_forecast(days.join(rolling, "date")).collect()}


def test_forecast(spark):
    days = series(spark)
    got = forecast(days)
    rows = days.orderBy("date").collect()
    start = dt.date(2021, 2, 1)
    assert got.keys() == {r.date for r in rows if r.date >= start}
    before = [r.incident_count for r in rows if r.date < start][-28:]
    assert got[start].flat_count == got[dt.date(2021, 2, 28)].flat_count == sum(before) / 28
    off, flat = (np.mean([abs(getattr(r, c) - r.incident_count) for r in got.values()]) for c in ("forecast_count", "flat_count"))
    assert off < 0.8 * flat and min(r.forecast_count for r in got.values()) >= 0
    later = forecast(days.withColumn("incident_count", F.when(F.col("date") >= "2021-06-01", 900).otherwise(F.col("incident_count"))))
    for date, r in got.items():
        if date < dt.date(2021, 7, 1):
            assert abs(later[date].forecast_count - r.forecast_count) < 1e-6 * r.forecast_count


def test_short_and_quiet_series(spark):
    days = series(spark)
    assert forecast(days.where("date < '2021-01-01'")) == {} == forecast(days.limit(0))
    quiet = forecast(days.withColumn("incident_count", F.lit(0).cast("long")))
    assert quiet and all(0 <= r.forecast_count < 0.01 for r in quiet.values())
