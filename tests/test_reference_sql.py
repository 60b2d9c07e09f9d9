"""The Spark jobs return the same rows as their DuckDB reference SQL."""

import math
import os

import duckdb
import pytest

from transitlens.plans import jobs
from transitlens.plans.reference_sql import REFERENCE_SQL

TABLES = (
    "incident_log", "request_log", "weather_daily", "weather_pages", "schedule_pages",
    "event_windows", "holiday_calendar", "rider_survey",
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = getattr(jobs, name)(spark, folder)
    expected = con.sql(f"SELECT {', '.join(df.columns)} FROM ({REFERENCE_SQL[name]})").fetchall()
    assert _rows(df.collect()) == _rows(expected)
