"""Unusual days, matched days and duration summaries against plain Python versions."""

import datetime as dt
from statistics import mean, median, stdev

import numpy as np
import pytest

from transitlens.operators.duration_summaries import duration_percentiles, duration_summaries
from transitlens.operators.effects import matched_effect
from transitlens.plans import jobs
from transitlens.plans.analysis import Analysis


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def context(spark, folder):
    return {r.date: r for r in Analysis(spark, folder).day_context.where("in_trimmed").collect()}


def test_unusual_days(spark, folder, context):
    expected = {}
    for date, r in context.items():
        others = [context[d].incident_count for w in range(-8, 9) if w and (d := date + dt.timedelta(7 * w)) in context]
        if len(others) >= 8:
            usual = median(others)
            score = (r.incident_count - usual) / max(usual ** 0.5, 1.4826 * median(abs(x - usual) for x in others))
            if abs(score) >= 3:
                expected[date] = (r.incident_count, usual, pytest.approx(score), r.any_weather_flag, r.holiday_name, r.event_name, r.opponent)
    assert {r.date: tuple(r)[1:] for r in jobs.unusual_days(spark, folder).collect()} == expected


def matched(days, flag):
    more, seen = [], []
    for a in days:
        near = sorted((abs(a["max_temp_c"] - b["max_temp_c"]), abs((a["date"] - b["date"]).days), b["date"], b["incident_count"]) for b in days
                      if a[flag] and not b[flag] and abs((a["date"] - b["date"]).days) <= 28 and a["is_weekend"] == b["is_weekend"]
                      and a["is_holiday"] == b["is_holiday"] and None not in (a["max_temp_c"], b["max_temp_c"]))[:3]
        if near:
            seen.append(a["incident_count"])
            more.append(a["incident_count"] - mean(x[3] for x in near))
    margin = 1.96 * stdev(more) / len(more) ** 0.5
    usual = mean(seen) - mean(more)
    return (sum(a[flag] for a in days), len(more), mean(seen), usual, mean(more), mean(more) - margin, mean(more) + margin, mean(seen) / usual)


def test_matched_snow_effect(spark, folder, context):
    row = jobs.matched_snow_effect(spark, folder).collect()
    assert len(row) == 1 and tuple(row[0]) == pytest.approx(matched(list(context.values()), "snow_or_prev_flag"))


def test_matching_without_flagged_days(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1), 3, False, False, 1.0, False)],
                                 "date date, incident_count long, is_weekend boolean, is_holiday boolean, max_temp_c double, snow boolean")
    assert tuple(matched_effect(days, "snow").first()) == (0, 0, *[None] * 6)


def check_percentiles(rows, got):
    groups = {}
    for r in rows:
        if r.line_id is not None and r.duration_min is not None:
            for period in (f"{r.date:%Y-%m}", f"{r.date:%Y}", "all"):
                groups.setdefault((r.line_id, period), []).append(r.duration_min)
    assert {(r.line_id, r.period) for r in got} == groups.keys() and len(got) == len(groups)
    for r in got:
        values = np.array(groups[r.line_id, r.period])
        assert r.row_count == len(values) and r.p50_min <= r.p90_min <= r.p99_min
        for p, value in ((50, r.p50_min), (90, r.p90_min), (99, r.p99_min)):
            assert value in values
            assert (values < value).mean() <= (p + 1) / 100 and (values <= value).mean() >= (p - 1) / 100


def test_duration_percentiles(spark, folder):
    check_percentiles(Analysis(spark, folder, materialize=False).incidents.collect(), jobs.duration_percentiles(spark, folder).collect())


def test_percentiles_of_many_rows(spark):
    from pyspark.sql import functions as F
    rows = spark.range(200_000).select(F.lit(1).alias("line_id"), F.expr("date_add(date'2023-11-01', cast(id % 90 as int))").alias("date"),
                                       F.round(F.exp(3 * F.rand(1)), 3).alias("duration_min"))
    check_percentiles(rows.collect(), duration_percentiles(duration_summaries(rows)).collect())
