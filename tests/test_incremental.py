"""Refreshing only changed dates gives the tables of a full refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.plans import incremental
from transitlens.plans.refresh import run_layers
from transitlens.sources.store import read_layer


def rows_of(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_a_full_refresh(spark, data_root, scale, tmp_path, monkeypatch):
    log = spark.read.parquet(f"{data_root}/{scale}/incident_log.parquet")
    weather = spark.read.parquet(f"{data_root}/{scale}/weather_daily.parquet")
    earlier = log.where("calendar_date is null or calendar_date not like '2023-05%'").unionAll(log.where("calendar_date like '2022-03-1%'"))
    root = str(tmp_path / "by_date")
    first = incremental.refresh_changed_dates(spark, earlier, weather, root)
    assert {r.old_incident_count for r in first.collect()} == {0}

    with monkeypatch.context() as m:
        def stopped(*_):
            raise KeyboardInterrupt
        m.setattr(incremental, "read_refreshed", stopped)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_changed_dates(spark, log, weather, root)
    before = {r.date: r for r in incremental.read_refreshed(spark, root, "fact_daily").collect()}
    assert sum(r.incident_count for r in before.values()) == sum(r.incident_count for r in first.collect())

    changes = {r.date: r for r in incremental.refresh_changed_dates(spark, log, weather, root).collect()}
    run_layers(spark, log, weather, str(tmp_path / "full"))
    after = {r.date: r for r in read_layer(spark, str(tmp_path / "full"), "gold", "fact_daily").collect()}
    moved = {d for d in before.keys() | after.keys() if before.get(d) != after.get(d)}
    assert moved and moved <= changes.keys() and all(f"{d:%Y-%m}" == "2023-05" or f"{d:%Y-%m}" == "2022-03" for d in changes)
    for d, r in changes.items():
        old, new = (x.get(d) for x in (before, after))
        assert tuple(r)[1:] == (old.incident_count if old else 0, new.incident_count if new else 0,
                                old.total_disruption_min if old else 0, new.total_disruption_min if new else 0)
    for name, layer in incremental.BY_DATE.items():
        assert rows_of(incremental.read_refreshed(spark, root, name)) == rows_of(read_layer(spark, str(tmp_path / "full"), layer, name))
    assert rows_of(read_layer(spark, root, "gold", "quality_report")) == rows_of(read_layer(spark, str(tmp_path / "full"), "gold", "quality_report"))
    assert incremental.refresh_changed_dates(spark, log, weather, root).collect() == []


def test_dates_can_vanish_and_weather_can_change(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/incident_log.parquet")
    weather = spark.read.parquet(f"{data_root}/sf0.001/weather_daily.parquet")
    root = str(tmp_path)
    incremental.refresh_changed_dates(spark, log, weather, root)
    day = incremental.read_refreshed(spark, root, "fact_joined").where("max_temp_c is not null").agg(F.max("date")).first()[0]
    assert incremental.refresh_changed_dates(spark, log, weather.where(F.col("date") != str(day)), root).collect() == []
    assert incremental.read_refreshed(spark, root, "fact_joined").where(F.col("date") == day).first().max_temp_c is None
    gone = incremental.refresh_changed_dates(spark, log.where(~F.col("calendar_date").contains(str(day))), weather, root).collect()
    assert [(r.date, r.incident_count) for r in gone] == [(day, 0)] and gone[0].old_incident_count > 0
    assert day not in {r.date for r in incremental.read_refreshed(spark, root, "clean_incidents").collect()}
    assert isinstance(day, dt.date)
