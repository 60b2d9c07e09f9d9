import datetime as dt

import pytest

from tests.helpers import daily_rows
from transitlens.operators import context
from transitlens.sources.requests import request_daily_counts

REQ = "id_unique string, dds_date_creation string, nature string, source_extract string"


def test_request_daily_counts(spark):
    log = spark.createDataFrame([
        ("1", "2019-01-01T08:00:00", "Requete", "archive"),
        ("2", "2019-01-01 09:00:00", "Information", "archive"),
        ("2", "2019-01-01 09:00:00", "Information", "archive"),      # exact repeat counts again
        ("3", "2019-01-02T10:00:00", "Plainte", "archive"),
        ("3", "2019-01-02T10:00:00", "Plainte", "current"),          # both extracts count
        ("4", "2019-01-02T10:00:00", "requete", "current"),
        ("5", "2019-01-02T10:00:00", None, "current"),
        ("6", "inconnu", "Requete", "current"),
        ("7", "2021-02-30T09:15:00", "Requete", "current"),
        ("8", "", "Requete", "current"),
        ("9", "2018-12-31T23:59:59", "Requete", "archive"),
    ], REQ)
    got = sorted(tuple(r) for r in request_daily_counts(log, dt.date(2019, 1, 1), dt.date(2019, 12, 31)).collect())
    assert got == [(dt.date(2019, 1, 1), 1, 3, 2), (dt.date(2019, 1, 2), 2, 4, 0)]
    assert request_daily_counts(log, dt.date(2019, 1, 2), dt.date(2019, 1, 2)).count() == 1


def test_daily_with_requests_zero_fill_and_empty_table(spark):
    s = "date date, complaint_count bigint, total_count bigint, information_count bigint"
    daily = daily_rows(spark, [(dt.date(2019, 1, 1), 3, 1.0), (dt.date(2019, 1, 2), 4, 2.0)])
    req = spark.createDataFrame([(dt.date(2019, 1, 1), 5, 9, 2)], s)
    got = sorted(tuple(r) for r in context.daily_with_requests(daily, req).collect())
    assert got == [(dt.date(2019, 1, 1), 3, 1.0, 5, 9, 2), (dt.date(2019, 1, 2), 4, 2.0, 0, 0, 0)]
    empty = context.daily_with_requests(daily, spark.createDataFrame([], s)).collect()
    assert {tuple(r)[3:] for r in empty} == {(None, None, None)}


def test_guarded_correlation(spark):
    rows = [(10 + i % 5, 10 + i) for i in range(31)]
    df = spark.createDataFrame(rows, "incident_count bigint, complaint_count bigint")
    r = context.guarded_correlation(df, "complaint_count", "incident_count", 30).first()
    assert r.pairs == 31 and r.r == pytest.approx(0.0754, abs=1e-4)
    assert context.guarded_correlation(df, "complaint_count", "incident_count", 32).first().r is None


def test_request_totals_and_yearly_summary(spark):
    df = spark.createDataFrame([
        (dt.date(2019, 1, 1), 2, 4), (dt.date(2019, 1, 2), 4, None), (dt.date(2019, 2, 1), 6, 9)],
        "date date, incident_count bigint, complaint_count bigint")
    got = {r.month: tuple(r)[1:] for r in context.request_totals(df).collect()}
    assert got == {"2019-01": (6, 4, 2, 4.0), "2019-02": (6, 9, 1, 9.0), "all": (12, 13, 3, 6.5)}
    y = context.request_yearly_summary(df).first()
    assert (y.mean_daily_complaints, y.mean_daily_incidents) == (6.5, 4.0)
    assert y.complaint_to_incident_ratio == pytest.approx(6.5 / 4)


def test_survey_change_orders_by_year(spark):
    s = spark.createDataFrame([(2024, 70.9, "m", "s"), (2018, 72.5, "m", "s"), (2020, 80.0, "m", "s")],
                              "year int, experience_pct double, metric string, source string")
    r = context.survey_change(s).first()
    assert tuple(r) == (2018, 72.5, 2024, 70.9, -2, "fell")
    empty = spark.createDataFrame([], "year int, experience_pct double, metric string, source string")
    assert context.survey_change(empty).count() == 0


def _brute_request_counts(path, start, end):
    """Plain-Python daily counts: valid stamps only, bounds inclusive, every row counted."""
    import re

    import pandas as pd

    log = pd.read_parquet(path, columns=["dds_date_creation", "nature"])
    shape = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})$")
    counts = {}
    for stamp, nature in zip(log["dds_date_creation"], log["nature"]):
        m = shape.match(stamp) if isinstance(stamp, str) else None
        if not m:
            continue
        try:
            day = dt.date.fromisoformat(m.group(1))
            dt.time(int(m.group(2)), int(m.group(3)), int(m.group(4)))
        except ValueError:
            continue
        if (start and day < start) or (end and day > end):
            continue
        c = counts.setdefault(day, [0, 0, 0])
        c[0] += nature in ("Requete", "Plainte")
        c[1] += 1
        c[2] += nature == "Information"
    return sorted((d, *c) for d, c in counts.items())


@pytest.mark.parametrize("bounds", [(None, None), (dt.date(2020, 3, 1), dt.date(2020, 3, 31))])
def test_request_daily_counts_range_matches_brute_force(spark, data_root, bounds):
    import os

    from transitlens.plans import jobs

    folder = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in jobs.request_daily_counts_range(spark, folder, *bounds).collect())
    assert got == _brute_request_counts(os.path.join(folder, "request_log.parquet"), *bounds)
    assert got
