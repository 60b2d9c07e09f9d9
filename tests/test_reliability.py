import datetime as dt

import pytest

from tests.helpers import daily_rows
from transitlens.operators import reliability as rel


def _month(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    return daily_rows(spark, [(d, 10 + i % 5, 20.0 + i) for i, d in enumerate(days)])


def test_one_month_scores_index_and_forecast(spark):
    daily = _month(spark)
    scored = rel.reliability_daily(daily)
    rows = scored.collect()
    assert {(r.baseline_incidents, r.baseline_disruption_min) for r in rows} == {(12.0, 35.0)}
    assert all(0 <= r.reliability_score <= 100 for r in rows)
    idx = rel.reliability_index(scored).first()
    assert (idx.score, idx.baseline_incidents, idx.baseline_disruption_min) == (92.1, 12.0, 35.0)
    fc = rel.flat_forecast(rel.rolling_mean_daily(daily)).collect()
    assert [r.date for r in fc] == [dt.date(2019, 2, d) for d in range(1, 8)]
    assert fc[0].forecast_incident_count == pytest.approx(sum(10 + i % 5 for i in range(3, 31)) / 28)
    by_year = rel.reliability_by_year(scored).first()
    assert (by_year.year, by_year.day_count, by_year.is_complete_year) == (2019, 31, False)


def test_rolling_mean_needs_seven_rows(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=2 * i) for i in range(8)]
    got = rel.rolling_mean_daily(daily_rows(spark, [(d, i, 0.0) for i, d in enumerate(days)])).collect()
    got = sorted(got)
    assert [r.rolling_mean for r in got[:6]] == [None] * 6
    assert got[6].rolling_mean == pytest.approx(3.0)
    assert got[7].rolling_mean == pytest.approx(3.5)


def test_zero_median_voids_scores_and_index_is_zero(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    daily = daily_rows(spark, [(d, 1, 0.0) for d in days])
    scored = rel.reliability_daily(daily)
    assert scored.count() == 0
    assert tuple(rel.reliability_index(scored).first()) == (0.0, 0.0, 0.0)
    assert rel.flat_forecast(rel.rolling_mean_daily(daily)).first().forecast_incident_count is None


def test_best_worst_year_falls_back_to_all_years(spark):
    by_year = spark.createDataFrame([(2019, 80.0, 100, False), (2020, 90.0, 50, False), (2021, 80.0, 20, False)],
                                    "year int, reliability_score double, day_count bigint, is_complete_year boolean")
    got = sorted(tuple(r) for r in rel.best_worst_year(by_year).collect())
    assert got == [("best", 2020, 90.0), ("partial", 2019, 80.0), ("partial", 2020, 90.0),
                   ("partial", 2021, 80.0), ("worst", 2019, 80.0)]


def test_recent_years_keeps_latest_years_present(spark):
    days = [dt.date(2019, 5, 1), dt.date(2021, 5, 1), dt.date(2022, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    daily = daily_rows(spark, [(d, 1, 0.0) for d in days])
    got = sorted(r.date for r in rel.recent_years(daily, 2).collect())
    assert got == [dt.date(2022, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert len(rel.recent_days(daily, 2).collect()) == 2


def test_keyed_series_equal_separate_runs(spark):
    from transitlens.operators.facts import trim_partial_month
    a = [(f"n{k}", dt.date(2019, 1, 1) + dt.timedelta(days=i), i % 4 + k, 1.0)
         for k in (1, 2) for i in range(45 + 10 * k)]
    keyed = spark.createDataFrame(a, "network string, date date, incident_count bigint, total_disruption_min double")
    both = {(r.network, r.date): r.rolling_mean
            for r in rel.rolling_mean_daily(trim_partial_month(keyed, ["network"]), keys=["network"]).collect()}
    for k in ("n1", "n2"):
        one = keyed.where(f"network = '{k}'").drop("network")
        alone = {r.date: r.rolling_mean for r in rel.rolling_mean_daily(trim_partial_month(one)).collect()}
        assert alone == {d: v for (n, d), v in both.items() if n == k}
