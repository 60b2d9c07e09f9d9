"""Disruption episodes, follow-up incidents and level shifts against brute force."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.operators import shifts
from transitlens.operators.episodes import disruption_episodes, knock_on_incidents
from transitlens.plans import jobs
from transitlens.plans.analysis import Analysis

LINES = {1: "Green", 2: "Orange", 4: "Yellow", 5: "Blue"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def timed(spark, folder):
    return Analysis(spark, folder, materialize=False).timed_incidents.collect()


def test_line_disrupted_time(spark, folder, timed):
    days = {}
    for r in timed:
        if r.duration_min is not None:
            days.setdefault((r.date, r.line_id), []).append((r.minute, r.duration_min))
    got = {(r.date, r.line_id): r for r in jobs.line_disrupted_time(spark, folder).collect()}
    assert got.keys() == days.keys() and got
    for key, rows in days.items():
        halves = sorted({h for start, n in rows for h in range(2 * start, int(2 * (start + n)))})
        streaks = [len(list(g)) / 2 for _, g in itertools.groupby(enumerate(halves), lambda p: p[1] - p[0])]
        r = got[key]
        assert (r.line_name, r.incident_count, r.incident_min) == (LINES[key[1]], len(rows), sum(n for _, n in rows))
        assert (r.disrupted_min, r.longest_min) == (sum(streaks), max(streaks, default=0))


def test_episodes_that_touch_are_one(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, 1, m, n) for m, n in ((300, 10.0), (310, 3.5), (313, 0.5), (315, 5.0), (300, 2.0), (400, None))] + [(day, 2, 1670, 30.0)]
    got = disruption_episodes(spark.createDataFrame(rows, "date date, line_id int, minute int, duration_min double")).collect()
    assert {tuple(r)[1:] for r in got} == {(1, 300.0, 313.5, 4, 16.0), (1, 315.0, 320.0, 1, 5.0), (2, 1670.0, 1700.0, 1, 30.0)}


def follow_ups(rows, last):
    at = {line: sorted({r.date.toordinal() * 1440 + r.minute for r in rows if r.line_id == line}) for line in LINES}

    def any_after(line, moment):
        i = np.searchsorted(at[line], moment, "right")
        return i < len(at[line]) and at[line][i] <= moment + 60

    out = {}
    for a, b in itertools.product(LINES, LINES):
        asked = [r.date.toordinal() * 1440 + r.minute for r in rows if r.line_id == a and r.date <= last - dt.timedelta(7)]
        n, control = (sum(any_after(b, m + shift) for m in asked) for shift in (0, 7 * 1440))
        out[LINES[a], LINES[b]] = (len(asked), n, control, n / control if control else None)
    return out


def test_knock_on_incidents(spark, folder, timed):
    last = jobs.daily_facts(spark, folder).agg(F.max("date")).first()[0]
    got = jobs.knock_on_incidents(spark, folder).collect()
    assert len(got) == 16 and {tuple(r)[:2]: tuple(r)[2:] for r in got} == follow_ups(timed, last)


def test_knock_on_incidents_of_a_busy_month(spark):
    rng = np.random.default_rng(4)
    rows = [(dt.date(2024, 1, 1 + int(d)), int(line), int(m), 1.0) for d, line, m in
            zip(rng.integers(0, 28, 900), rng.choice(list(LINES), 900, p=[0.7, 0.1, 0.1, 0.1]), rng.integers(240, 1680, 900))]
    timed = spark.createDataFrame(rows + rows[:50], "date date, line_id int, minute int, duration_min double")
    got = knock_on_incidents(timed, timed.agg(F.max("date")))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == follow_ups(timed.collect(), max(r[0] for r in rows))
    none = knock_on_incidents(timed.limit(0), timed.limit(0).agg(F.max("date"))).collect()
    assert len(none) == 16 and all(tuple(r)[2:] == (0, 0, 0, None) for r in none)


def cheapest(x, least, penalty):
    """The best cut among all cuts, found one by one."""
    n, best = len(x), None
    for k in range(n // least + 1):
        for inner in itertools.combinations(range(least, n - least + 1), k):
            cuts = [0, *inner, n]
            if k and min(np.diff(cuts)) < least:
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cuts, cuts[1:]))
            if best is None or cost < best[0] - 1e-9:
                best = (cost, cuts[:-1])
    return best[1]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for n in (1, 3, 5, 6, 11, 14, 16):
        for penalty in (0.0, 0.5, 3.0):
            x = rng.normal(0, 1, n) + 3 * (np.arange(n) > n // 2)
            assert shifts.best_cuts(x, 3, penalty) == cheapest(x, 3, penalty)
    assert shifts.best_cuts(np.zeros(400), 90, 0.0) == [0]


def test_line_level_shifts(spark, folder):
    got = jobs.line_level_shifts(spark, folder).collect()
    trimmed = [r.date for r in jobs.trimmed_daily(spark, folder).collect()]
    for name in ("All", *LINES.values()):
        rows = sorted((r for r in got if r.series == name), key=lambda r: r.first_date)
        assert rows[0].first_date == min(trimmed) and rows[-1].last_date == max(trimmed)
        assert [r["shift"] is None for r in rows] == [True] + [False] * (len(rows) - 1)
        assert all((b.first_date - a.last_date).days == 1 for a, b in zip(rows, rows[1:]))
        assert all(r.day_count == (r.last_date - r.first_date).days + 1 for r in rows)


def test_a_lasting_shift_is_dated(spark):
    start, rng = dt.date(2020, 1, 1), np.random.default_rng(6)
    rows = [("Green", start + dt.timedelta(i), int(rng.poisson(9 if i < 700 else 15)) + 4 * (i % 7 < 5)) for i in range(1400)]
    rows += [("Blue", start + dt.timedelta(i), 0) for i in range(1400)]
    got = shifts.level_shifts(spark.createDataFrame(rows, "series string, date date, incident_count long")).orderBy("series", "first_date").collect()
    assert [r.series for r in got] == ["Blue", "Green", "Green"]
    assert abs((got[2].first_date - start).days - 700) <= 5 and 4 < got[2]["shift"] < 7
