"""Headline hypotheses, the fifteen comparisons and the findings report against plain Python counts."""

import datetime as dt
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from transitlens.operators.facts import with_cause
from transitlens.plans import jobs
from transitlens.plans.analysis import Analysis
from transitlens.plans.findings import findings_report
from transitlens.plans.significance import line_snow_sample

WINTER, SUMMER = (12, 1, 2), (6, 7, 8)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def facts(spark, folder):
    """Incident rows, and per trimmed date the count, the four weather flags and the calendar."""
    a = Analysis(spark, folder, materialize=False)
    rows = with_cause(a.incidents, a.config).collect()
    weather = {r.date: r for r in a.weather.collect()}
    calendar = {r.date: r for r in jobs.calendar_lookup(spark, folder).collect()}
    daily = Counter(r.date for r in rows)
    last = max(daily)
    month_ends = (last + dt.timedelta(1)).day == 1
    dates = sorted(d for d in daily if month_ends or (d.year, d.month) != (last.year, last.month))
    flags = {d: {f: bool(d in weather and weather[d][f]) for f in ("snow_day_flag", "heavy_rain_flag", "cold_snap_flag", "freeze_thaw_flag")} for d in dates}
    for k, d in enumerate(dates):
        flags[d]["carried"] = flags[d]["snow_day_flag"] or (k > 0 and flags[dates[k - 1]]["snow_day_flag"])
        flags[d]["lag_2"] = k > 1 and flags[dates[k - 2]]["snow_day_flag"]
    return rows, {d: daily[d] for d in dates}, flags, calendar


def arms(pairs):
    on, off = [v for v, f in pairs if f], [v for v, f in pairs if not f]
    return mean(on) / mean(off), mean(on), mean(off), len(on), len(off)


@pytest.fixture(scope="module")
def comparisons(facts):
    rows, daily, flags, calendar = facts

    def dated(flag):
        return arms([(n, flag(d)) for d, n in daily.items()])

    def grouped(keep, flag):
        return arms([(n, flag(d)) for d, n in Counter(r.date for r in rows if keep(r)).items()])

    out = {
        "h3_snow_network": dated(lambda d: flags[d]["carried"]),
        "h1_winter_summer": arms([(n, d.month in WINTER) for d, n in daily.items() if d.month in WINTER + SUMMER]),
        "home_game_network": dated(lambda d: calendar[d].is_home_game),
        "holiday_network": dated(lambda d: calendar[d].is_holiday),
        "snow_lag_d2": dated(lambda d: flags[d]["lag_2"]),
    }
    for cause, name in (("Clientèle", "snow_clientèle"), ("Équipements fixes", "snow_équipements_fixes")):
        out[name] = grouped(lambda r: r.cause == cause, lambda d: d in flags and flags[d]["snow_day_flag"])
    for line in ("Green", "Orange", "Blue", "Yellow"):
        out[f"snow_{line.lower()}"] = grouped(lambda r: r.line_name == line, lambda d: d in flags and flags[d]["carried"])
        out[f"home_game_{line.lower()}"] = grouped(lambda r: r.line_name == line, lambda d: calendar[d].is_home_game)
    return out


@pytest.fixture(scope="module")
def hypotheses(facts, comparisons):
    rows, daily, flags, _ = facts
    hours = [r.hour for r in rows if r.is_weekday and r.hour is not None]
    out = {"H1": comparisons["h1_winter_summer"][0], "H3": comparisons["h3_snow_network"][0],
           "H2": sum(h in (7, 8, 9) for h in hours) / len(hours), "H8": sum(h in (16, 17, 18) for h in hours) / len(hours),
           "H7": arms([(n, d.weekday() < 5) for d, n in daily.items()])[0]}
    for name, flag in (("H4", "heavy_rain_flag"), ("H5", "cold_snap_flag"), ("H6", "freeze_thaw_flag")):
        out[name] = arms([(n, flags[d][flag]) for d, n in daily.items()])[0]
    return out


def test_hypothesis_suite(spark, folder, hypotheses):
    assert {r.hypothesis_id: r.value for r in jobs.hypothesis_suite(spark, folder).collect()} == pytest.approx(hypotheses)


def test_significance_table_and_ranking(spark, folder, comparisons):
    table = jobs.significance_table(spark, folder)
    rows = {r.comparison_id: r for r in table.collect()}
    assert rows.keys() == comparisons.keys() and len(rows) == 15
    for name, r in rows.items():
        assert (r.lift, r.flag_mean, r.baseline_mean, r.n_flag, r.n_baseline) == pytest.approx(comparisons[name])
        if min(r.n_flag, r.n_baseline) >= 20:
            assert r.ci_low < r.lift < r.ci_high and 0 < r.p_value <= 1
        else:
            assert (r.ci_low, r.ci_high, r.p_value) == (None,) * 3
    ranked = jobs.significance_ranking(spark, folder).orderBy("rank").collect()
    order = sorted(rows.values(), key=lambda r: (r.p_value is None, r.p_value, r.comparison_id))
    assert [(r.comparison_id, r.lift) for r in ranked] == [(r.comparison_id, r.lift) for r in order]
    assert [r.significant_95 for r in ranked] == [r.p_value is not None and r.p_value < 0.05 for r in order]


def test_tests_by_line(spark, folder, comparisons):
    for job, name in ((jobs.snow_lift_by_line, "snow_"), (jobs.game_lift_by_line, "home_game_")):
        got = {r.line_name: (r.lift, r.n_flag) for r in job(spark, folder).collect()}
        assert got == {k.removeprefix(name).capitalize(): pytest.approx((v[0], v[3])) for k, v in comparisons.items()
                       if k.startswith(name) and k.removeprefix(name) in ("green", "orange", "blue", "yellow")}


def test_snow_carries_over_a_gap_in_the_days(spark):
    """The incident day after a snow day counts as such even if days without incidents lie between."""
    class Made:
        line_daily = spark.createDataFrame([(dt.date(2024, 1, d), "Green", d) for d in (2, 5, 6)], "date date, line_name string, incident_count int")
        weather_lookup = (spark.createDataFrame([(dt.date(2024, 1, 2), True), (dt.date(2024, 1, 5), False), (dt.date(2024, 1, 6), False)],
                                                "date date, snow_day_flag boolean")
                          .withColumn("snow_or_prev_flag", F.expr("snow_day_flag or lag(snow_day_flag, 1, false) over (order by date)")))
    assert {(r.value, r.flag) for r in line_snow_sample(Made).collect()} == {(2.0, True), (5.0, True), (6.0, False)}


def test_findings_report(spark, folder, facts, hypotheses, comparisons):
    rows, daily, _, _ = facts
    found = {(r.section, r.metric, r.subject): r.value for r in findings_report(spark, folder).collect()}

    def section(name, metric):
        return {subject: value for (s, m, subject), value in found.items() if (s, m) == (name, metric)}

    assert found["dataset", "incident_rows", "network"] == len(rows)
    assert section("hypotheses", "value") == pytest.approx(hypotheses)
    assert section("significance", "lift") == pytest.approx({k: v[0] for k, v in comparisons.items()})
    assert section("lines", "incident_count") == Counter(r.line_name for r in rows if r.line_id is not None)
    tracked = ("Clientèle", "Équipements fixes", "Matériel roulant", "Exploitation trains")
    assert section("causes", "incident_count") == Counter(r.cause if r.cause in tracked else "Autres" for r in rows)
    assert section("seasonality", "mean_incidents_per_day") == pytest.approx(
        {str(m): mean(n for d, n in daily.items() if d.month == m) for m in range(1, 13)})
    timed = [r.duration_min for r in rows if r.duration_min is not None]
    assert found["durations", "mean_min", "all"] == pytest.approx(mean(timed)) and found["durations", "row_count", "all"] == len(timed)
    one_by_one = {("reliability", "score"): jobs.reliability_index, ("forecast", "forecast_incident_count"): jobs.flat_forecast,
                  ("activity", "r"): jobs.activity_effect, ("requests", "r"): jobs.complaint_incident_correlation, ("rider_survey", "change"): jobs.survey_change}
    for (name, metric), job in one_by_one.items():
        assert found[name, metric, "network"] == pytest.approx(job(spark, folder).first()[metric])
