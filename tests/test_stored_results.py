"""Stored results outlast calls and sessions, and follow their inputs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_incidents
from transitlens.plans import jobs
from transitlens.sources.store import read_layer
from transitlens.streaming import daily

WEATHER = ("date string, max_temp_c string, min_temp_c string, total_precip_mm string, total_snow_cm string, "
           "snow_on_ground_cm string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(df, folder, name):
    """Add a table's rows as one file called ``name`` to a landing folder."""
    parts = f"{folder}-{name}"
    df.coalesce(1).write.parquet(parts)
    os.makedirs(folder, exist_ok=True)
    (part,) = [x for x in os.listdir(parts) if x.endswith(".parquet")]
    shutil.copy(os.path.join(parts, part), os.path.join(folder, name))


@pytest.fixture
def landed(spark, tmp_path):
    """Made-up incidents and weather; one date is observed in two files of different size."""
    root = str(tmp_path / "landed")
    _land(raw_incidents(spark, [{"calendar_date": f"2020-01-0{d}"} for d in (1, 1, 2)]), f"{root}/incident_log.parquet", "a.parquet")
    early = [("2020-01-02", "1.0", "0", "0", "0", "0")]
    late = [("2020-01-02", "9.0", "0", "0", "0", "0")] + [(f"2021-02-{d:02d}", "3", "1", "0", "7", "0") for d in range(1, 29)]
    _land(spark.createDataFrame(early, WEATHER), f"{root}/weather_daily.parquet", "a.parquet")
    _land(spark.createDataFrame(late, WEATHER), f"{root}/weather_daily.parquet", "b.parquet")
    return root


def test_earlier_results_stay_readable(spark, landed):
    for job in (jobs.clean_incidents, jobs.clean_weather, jobs.layered_refresh):
        first = job(spark, landed)
        assert _rows(job(spark, landed)) == _rows(first)


def test_refresh_keeps_the_first_observation_and_equals_the_named_jobs(spark, landed):
    joined = {str(r.date): r.max_temp_c for r in jobs.layered_refresh(spark, landed).collect()}
    assert joined == {"2020-01-01": None, "2020-01-02": 1.0}
    root = f"{jobs._store_root(spark, landed)}/layers"
    for layer, name, job in (("silver", "clean_incidents", jobs.clean_incidents), ("silver", "clean_weather", jobs.clean_weather),
                             ("gold", "fact_daily", jobs.daily_facts), ("gold", "fact_by_line", jobs.line_daily_facts)):
        assert _rows(read_layer(spark, root, layer, name)) == _rows(job(spark, landed)), name


def test_refresh_from_csv_files(spark, landed, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text("date,max_temp_c,min_temp_c,total_precip_mm,total_snow_cm,snow_on_ground_cm\n"
                    "2020-01-02,5,1,0,0,0\n2020-01-02,6,1,0,0,0\n", encoding="utf-8")
    got = {str(r.date): r.max_temp_c for r in jobs.layered_refresh(spark, landed, weather_csv=str(path)).collect()}
    assert got == {"2020-01-01": None, "2020-01-02": 5.0}


def test_request_counts_are_reused_until_the_log_changes(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    log = spark.createDataFrame([("1", "2020-01-01T10:00:00", "Plainte", "archive")],
                                "id_unique string, dds_date_creation string, nature string, source_extract string")
    _land(log, f"{root}/request_log.parquet", "a.parquet")
    assert [r.total_count for r in jobs.request_daily_counts(spark, root).collect()] == [1]
    with monkeypatch.context() as m:
        m.setattr(jobs.Analysis, "requests", property(lambda self: pytest.fail("counted again")))
        assert [r.total_count for r in jobs.request_daily_counts(spark.newSession(), root).collect()] == [1]
    _land(log.withColumn("id_unique", F.lit("2")), f"{root}/request_log.parquet", "b.parquet")
    assert [r.total_count for r in jobs.request_daily_counts(spark, root).collect()] == [2]


def test_stream_job_goes_on_where_it_stopped(spark, landed, monkeypatch):
    monkeypatch.setattr(daily, "FULL_EVERY", 2)
    for i in range(4):
        assert _rows(jobs.daily_facts_stream(spark.newSession(), landed)) == _rows(jobs.daily_facts(spark, landed))
        _land(raw_incidents(spark, [{"calendar_date": f"2020-01-0{d}"} for d in (2, 3 + i)]),
              f"{landed}/incident_log.parquet", f"more-{i}.parquet")
    table, _ = jobs._stream_dirs(spark, landed, "incident_log")
    complete = spark.read.parquet(f"{table}/batch_id=2")
    assert {str(r.date) for r in complete.collect()} == {f"2020-01-0{d}" for d in (1, 2, 3, 4)}
