import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import daily_rows
from transitlens.operators import lifts
from transitlens.operators.weather import day_flags, weather_lookup

WX = ("date date, max_temp_c double, min_temp_c double, total_precip_mm double, total_snow_cm double, "
      "snow_on_ground_cm double, snow_day_flag boolean, heavy_rain_flag boolean, cold_snap_flag boolean, "
      "freeze_thaw_flag boolean")


def _days(start, n):
    return [start + dt.timedelta(days=i) for i in range(n)]


def _weather(spark, flags):
    rows = [(d, 1.0, 0.0, 0.0, 0.0, 0.0, f.get("snow", False), f.get("rain", False), f.get("cold", False),
             f.get("thaw", False)) for d, f in flags.items()]
    return spark.createDataFrame(rows, WX)


def test_season_ratio(spark):
    days = _days(dt.date(2019, 1, 1), 334)
    daily = daily_rows(spark, [(d, 20 if d.month in (12, 1, 2) else 10, 0.0) for d in days])
    r = lifts.season_ratio(daily).first()
    assert r.lift == pytest.approx(2.0)
    assert (r.flag_days, r.baseline_days) == (59, 92)


def test_weekday_ratio(spark):
    days = _days(dt.date(2019, 1, 1), 31)
    daily = daily_rows(spark, [(d, 14 if d.weekday() < 5 else 8, 0.0) for d in days])
    assert lifts.weekday_ratio(daily).first().lift == pytest.approx(1.75)


def test_snow_carryover_and_rain_lifts(spark):
    days = _days(dt.date(2019, 6, 1), 30)
    counts = {d: 10 for d in days}
    counts[days[5]] = counts[days[6]] = 30
    daily = daily_rows(spark, [(d, n, 0.0) for d, n in counts.items()])
    wx = _weather(spark, {d: {"snow": i in (5, 6), "rain": i == 10} for i, d in enumerate(days)})
    lookup = daily.join(weather_lookup(daily, wx).select("date", "snow_or_prev_flag"), "date")
    snow = lifts.snow_carryover_lift(lookup).first()
    assert snow.lift == pytest.approx((70 / 3) / 10)
    assert (snow.flag_days, snow.baseline_days) == (3, 27)

    counts = {d: 10 for d in days}
    counts[days[10]] = 25
    daily = daily_rows(spark, [(d, n, 0.0) for d, n in counts.items()])
    got = {r.flag: r for r in lifts.weather_lifts(day_flags(daily, wx)).collect()}
    assert got["heavy_rain_flag"].lift == pytest.approx(2.5)
    assert got["cold_snap_flag"].lift is None and got["cold_snap_flag"].flag_days == 0


def test_previous_row_jumps_gaps_and_missing_weather_is_false(spark):
    d = [dt.date(2020, 1, 1), dt.date(2020, 1, 5), dt.date(2020, 1, 6)]
    daily = daily_rows(spark, [(x, 1, 0.0) for x in d])
    wx = _weather(spark, {d[0]: {"snow": True}})
    got = {r.date: r.snow_or_prev_flag for r in weather_lookup(daily, wx).collect()}
    assert got == {d[0]: True, d[1]: True, d[2]: False}


def test_lagged_lifts_shift_rows(spark):
    days = _days(dt.date(2019, 1, 1), 31)
    daily = daily_rows(spark, [(x, 10 + i % 5, 20.0 + i) for i, x in enumerate(days)])
    wx = _weather(spark, {x: {"snow": i % 7 == 0} for i, x in enumerate(days)})
    got = {r.lag: r for r in lifts.lagged_lifts(day_flags(daily, wx)).collect()}
    counts = [10 + i % 5 for i in range(31)]
    for k in (0, 1, 2):
        flag = [i - k >= 0 and (i - k) % 7 == 0 for i in range(31)]
        on = [c for c, f in zip(counts, flag) if f]
        off = [c for c, f in zip(counts, flag) if not f]
        assert got[k].lift == pytest.approx((sum(on) / len(on)) / (sum(off) / len(off)))


def test_per_event_lift_baseline_includes_other_events(spark):
    days = _days(dt.date(2019, 7, 1), 10)
    daily = daily_rows(spark, [(x, 10 + i, 0.0) for i, x in enumerate(days)])
    ev = spark.createDataFrame([(days[0], "A"), (days[1], "A"), (days[1], "B"), (dt.date(2030, 1, 1), "C")],
                               "date date, event_name string")
    got = {r.event_name: r for r in lifts.per_event_lift(daily, ev).collect()}
    assert sorted(got) == ["A", "B"]
    assert got["A"].event_days == 2
    assert got["A"].mean_incidents_per_day == pytest.approx(10.5)
    assert got["A"].baseline_mean_per_day == pytest.approx(sum(range(12, 20)) / 8)
    assert got["B"].baseline_mean_per_day == pytest.approx((sum(range(10, 20)) - 11) / 9)


def test_zero_baseline_gives_null_lift(spark):
    daily = daily_rows(spark, [(dt.date(2019, 1, 7), 5, 0.0), (dt.date(2019, 1, 5), 0, 0.0)])
    assert lifts.weekday_ratio(daily).first().lift is None


def test_activity_effect(spark):
    df = spark.createDataFrame([(0, 4), (0, 6), (3, 10), (5, 14), (1, 7)], "activity_index int, incident_count bigint")
    r = lifts.activity_effect(df).first()
    assert (r.high_mean, r.quiet_mean, r.ratio) == (12.0, 5.0, 2.4)
    import numpy as np
    assert r.r == pytest.approx(np.corrcoef([0, 0, 3, 5, 1], [4, 6, 10, 14, 7])[0, 1])
    const = spark.createDataFrame([(0, 4), (0, 6)], "activity_index int, incident_count bigint")
    assert lifts.activity_effect(const).first().r is None


def test_trimmed_cause_day_flags_equals_join_to_trimmed_flags(spark):
    from transitlens.config import DEFAULT_CONFIG
    from transitlens.operators.facts import trim_partial_month

    tracked = DEFAULT_CONFIG.tracked_causes
    cause_daily = spark.createDataFrame(
        [(dt.date(2020, 1, 5), tracked[0], 2), (dt.date(2020, 1, 31), tracked[1], 1),
         (dt.date(2020, 2, 3), tracked[0], 4), (dt.date(2020, 2, 3), tracked[2], 1),
         # the latest date holds only an untracked cause; it still sets the trim boundary
         (dt.date(2020, 2, 10), "Autre chose", 3)],
        "date date, cause string, incident_count bigint")
    wx = _weather(spark, {dt.date(2020, 1, 5): {"snow": True}, dt.date(2020, 2, 3): {"snow": True, "rain": True}})
    daily = cause_daily.groupBy("date").agg(F.sum("incident_count").alias("incident_count"))
    expected = lifts.cause_day_flags(cause_daily.where(F.col("cause").isin(*tracked)),
                                     day_flags(trim_partial_month(daily), wx))
    got = lifts.trimmed_cause_day_flags(cause_daily, wx)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    feb = [r for r in got.collect() if r.date == dt.date(2020, 2, 3)]
    assert feb and not any(r.snow_day_flag for r in feb)
