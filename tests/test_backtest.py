"""Backtests of forecasts against plain loops."""

import datetime as dt
from statistics import mean

import numpy as np
import pytest

from transitlens.operators.backtest import forecast_backtest, smoothed_backtest, smoothed_errors
from transitlens.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_backtest(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    days = {r.date: r for r in jobs.rolling_mean_daily(spark, folder).collect()}
    got = {r.horizon: r for r in jobs.forecast_backtest(spark, folder).collect()}
    assert sorted(got) == list(range(1, 8))
    for h, r in got.items():
        pairs = [(a.rolling_mean, days[to].incident_count, days[ago].incident_count) for d, a in days.items() if a.rolling_mean is not None
                 and (to := d + dt.timedelta(h)) in days and (ago := to - dt.timedelta(7)) in days]
        assert r.comparisons == len(pairs) > 0
        assert (r.mean_error, r.mean_abs_error, r.weekday_abs_error) == pytest.approx(
            (mean(f - x for f, x, _ in pairs), mean(abs(f - x) for f, x, _ in pairs), mean(abs(x - w) for _, x, w in pairs)))


def test_nothing_to_compare(spark):
    rolling = spark.createDataFrame([(dt.date(2024, 1, 1), 3, None)], "date date, incident_count long, rolling_mean double")
    assert [tuple(r) for r in forecast_backtest(rolling).orderBy("horizon").collect()] == [(h, 0, None, None, None) for h in range(1, 8)]


def test_smoothing_learns_the_week_and_never_looks_ahead(spark):
    week = np.tile([10.0, 11, 12, 11, 10, 3, 2], 60)
    n, smoothed, flat = smoothed_errors(week).T
    assert n.tolist() == [len(week) - 56 - h for h in range(7)]
    assert (smoothed / n < 0.01).all() and (flat / n > 2).all()
    noisy = np.random.default_rng(9).poisson(week).astype(float)
    changed = noisy.copy()
    changed[300:] += 50
    assert np.array_equal(smoothed_errors(noisy[:300]), smoothed_errors(changed[:300]))
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(i), int(x)) for s, values in (("All", noisy), ("Blue", noisy[:20])) for i, x in enumerate(values)]
    got = {(r.series, r.horizon): r for r in smoothed_backtest(spark.createDataFrame(rows, "series string, date date, incident_count long")).collect()}
    assert len(got) == 14 and all(got["All", h].smoothed_abs_error < 0.8 * got["All", h].flat_abs_error for h in range(1, 8))
    assert all(tuple(got["Blue", h])[2:] == (0, None, None) for h in range(1, 8))


def test_forecast_comparison(spark, data_root):
    got = jobs.forecast_comparison(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == 35 and all(r.comparisons > 2000 for r in got)
    assert all(r.smoothed_abs_error < r.flat_abs_error for r in got if r.series == "All")
