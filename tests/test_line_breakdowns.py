"""Per-line duration and cause breakdowns, and lifts over the zero-filled daily series."""

import datetime as dt
import os

import pandas as pd
import pytest

from tests.helpers import daily_rows
from transitlens.operators import lifts
from transitlens.operators.facts import line_cause_daily_counts
from transitlens.plans import jobs


def _close(a, b):
    if a is None or b is None or pd.isna(a) or pd.isna(b):
        return (a is None or pd.isna(a)) and (b is None or pd.isna(b))
    return a == pytest.approx(b)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_duration_by_line_day_matches_pandas(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    clean = jobs.clean_incidents(spark, folder).select("date", "line_id", "line_name", "duration_min").toPandas()
    single = clean[clean["line_id"].notna()]
    expected = {}
    for (day, line), g in single.groupby(["date", "line_id"]):
        known = g["duration_min"].dropna()
        expected[(day, int(line))] = (len(g), known.median() if len(known) else None,
                                      known.mean() if len(known) else None, len(known))
    got = jobs.duration_by_line_day(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        n, median, mean, timed = expected[(r.date, r.line_id)]
        assert (r.incident_count, r.timed_count) == (n, timed)
        assert _close(r.median_min, median) and _close(r.mean_min, mean)


def test_duration_by_line_day_without_durations(spark):
    rows = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, "Green", None), (dt.date(2020, 1, 1), 1, "Green", None),
         (dt.date(2020, 1, 1), 2, "Orange", 4.0), (dt.date(2020, 1, 1), 2, "Orange", None),
         (dt.date(2020, 1, 1), None, "Multi", 9.0)],
        "date date, line_id int, line_name string, duration_min double")
    from transitlens.operators.profiles import duration_by_line_day

    got = {r.line_id: r for r in duration_by_line_day(rows).collect()}
    assert set(got) == {1, 2}
    assert (got[1].incident_count, got[1].timed_count, got[1].median_min) == (2, 0, None)
    assert (got[2].incident_count, got[2].timed_count, got[2].median_min, got[2].mean_min) == (2, 1, 4.0, 4.0)


def test_cause_lift_by_line_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = jobs._a(spark, folder)
    counts = line_cause_daily_counts(a.incidents, a.config).toPandas()
    flags = (a.trimmed_flags.select("date", "snow_day_flag")
             .join(a.calendar.select("date", "is_home_game"), "date", "left").toPandas())
    j = counts.merge(flags, on="date")
    expected = {}
    for context, col in (("snow", "snow_day_flag"), ("home_game", "is_home_game")):
        flagged = j[col].fillna(False).astype(bool)
        for (line, cause), g in j.assign(_f=flagged).groupby(["line_id", "cause"]):
            on, off = g[g["_f"]]["incident_count"], g[~g["_f"]]["incident_count"]
            fm = on.mean() if len(on) else None
            bm = off.mean() if len(off) else None
            lift = fm / bm if fm is not None and bm else None
            expected[(int(line), cause, context)] = (len(on), len(off), fm, bm, lift)
    got = jobs.cause_lift_by_line(spark, folder).collect()
    assert got and len(got) == len(expected)
    for r in got:
        fd, bd, fm, bm, lift = expected[(r.line_id, r.cause, r.context)]
        assert (r.flag_days, r.baseline_days) == (fd, bd)
        assert _close(r.flag_mean, fm) and _close(r.baseline_mean, bm) and _close(r.lift, lift)


def test_calendar_day_lift_counts_quiet_days_as_zero(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    calendar = spark.createDataFrame(
        [(d, d.day == 1, d.day == 2, False) for d in days],
        "date date, is_holiday boolean, is_major_event boolean, is_home_game boolean")
    # Incidents on the 1st-10th only; the other 21 days of January are quiet.
    daily = daily_rows(spark, [(d, 4, 0.0) for d in days[:10]])
    weather = spark.createDataFrame(
        [(d, d.day in (5, 20), False, False, False) for d in days],
        "date date, snow_day_flag boolean, heavy_rain_flag boolean, cold_snap_flag boolean, "
        "freeze_thaw_flag boolean")
    out = {r.flag: r for r in lifts.calendar_day_lift(lifts.zero_filled_daily(daily, calendar, weather)).collect()}
    snow = out["snow_day_flag"]
    assert (snow.flag_days, snow.baseline_days, snow.zero_days) == (2, 29, 21)
    assert snow.flag_mean == pytest.approx(2.0)          # (4 + 0) / 2
    assert snow.baseline_mean == pytest.approx(36 / 29)  # nine days of 4, twenty quiet days
    assert snow.lift == pytest.approx(2.0 / (36 / 29))
    assert out["is_home_game"].flag_days == 0 and out["is_home_game"].lift is None
    assert out["is_holiday"].flag_mean == pytest.approx(4.0)


def test_calendar_day_lift_drops_partial_last_month(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(45)]
    calendar = spark.createDataFrame([(d, False, False, False) for d in days],
                                     "date date, is_holiday boolean, is_major_event boolean, is_home_game boolean")
    daily = daily_rows(spark, [(days[0], 1, 0.0), (days[-1], 1, 0.0)])
    weather = spark.createDataFrame([(days[0], True, False, False, False)],
                                    "date date, snow_day_flag boolean, heavy_rain_flag boolean, "
                                    "cold_snap_flag boolean, freeze_thaw_flag boolean")
    filled = lifts.zero_filled_daily(daily, calendar, weather)
    assert filled.count() == 31
    assert filled.agg({"date": "max"}).first()[0] == dt.date(2021, 1, 31)


def test_line_calendar_day_lift_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = jobs._a(spark, folder)
    line_daily = a.line_daily.select("date", "line_id", "incident_count").toPandas()
    cal = a.calendar.select("date", "is_holiday", "is_major_event", "is_home_game").toPandas()
    wx = a.weather.select("date", "snow_day_flag", "heavy_rain_flag", "cold_snap_flag",
                          "freeze_thaw_flag").toPandas()
    latest = cal["date"].max()
    month_end = (pd.Timestamp(latest) + pd.offsets.MonthEnd(0)).date()
    keep = cal["date"] if latest == month_end else cal["date"][cal["date"] < latest.replace(day=1)]
    flags = ["snow_day_flag", "heavy_rain_flag", "cold_snap_flag", "freeze_thaw_flag",
             "is_holiday", "is_major_event", "is_home_game"]
    expected = {}
    for line in (1, 2, 4, 5):
        grid = cal[cal["date"].isin(keep)].merge(wx, on="date", how="left")
        counts = line_daily[line_daily["line_id"] == line][["date", "incident_count"]]
        grid = grid.merge(counts, on="date", how="left").fillna({"incident_count": 0})
        for f in flags:
            on = grid[f].fillna(False).astype(bool)
            fm, bm = grid["incident_count"][on].mean(), grid["incident_count"][~on].mean()
            lift = fm / bm if on.any() and (~on).any() and bm else None
            expected[(line, f)] = (int(on.sum()), int((~on).sum()), fm if on.any() else None, lift)
    got = jobs.line_calendar_day_lift(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        fd, bd, fm, lift = expected[(r.line_id, r.flag)]
        assert (r.flag_days, r.baseline_days) == (fd, bd)
        assert _close(r.flag_mean, fm) and _close(r.lift, lift)
