"""Edge cases of daily series, text repair, stored results and per-line reliability."""

import datetime as dt

from helpers import daily_rows, raw_incidents
from pyspark.sql import functions as F

from transitlens.functions.text import repair_text
from transitlens.operators import context, reliability
from transitlens.plans import jobs
from transitlens.sources.store import export_csv, materialize_if_absent, read_csv_table

REQUESTS = "date date, complaint_count bigint, total_count bigint, information_count bigint"


def test_forecast_and_totals_of_an_empty_series(spark):
    empty = daily_rows(spark, [])
    assert reliability.flat_forecast(reliability.rolling_mean_daily(empty)).count() == 0
    totals = context.request_totals(context.daily_with_requests(empty, spark.createDataFrame([], REQUESTS))).collect()
    assert [(r.month, r.incident_total, r.days) for r in totals] == [("all", None, 0)]


def test_totals_add_up_over_months(spark):
    daily = daily_rows(spark, [(dt.date(2019, 1, 31), 3, 1.0), (dt.date(2019, 2, 1), 4, 2.0), (dt.date(2019, 2, 2), 1, 2.0)])
    requests = spark.createDataFrame([(dt.date(2019, 1, 31), 6, 9, 2)], REQUESTS)
    got = {r.month: tuple(r)[1:] for r in context.request_totals(context.daily_with_requests(daily, requests)).collect()}
    assert got == {"2019-01": (3, 6, 1, 6.0), "2019-02": (5, 0, 2, 0.0), "all": (8, 6, 3, 2.0)}


def test_text_with_control_characters_is_not_repaired(spark):
    # Made up for the test: the second text holds U+0085, which has no cp1252 byte.
    rows = spark.createDataFrame([("ClientÃ¨le",), ("ClientÃ¨le\u0085",)], "t string").select(repair_text("t").alias("t")).collect()
    assert [r.t for r in rows] == ["Clientèle", "ClientÃ¨le\u0085"]


def test_stored_results_keep_empty_text_and_are_built_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None)], "id int, opponent string")
    export_csv(rows, f"{tmp_path}/t")
    assert sorted(map(tuple, read_csv_table(spark, f"{tmp_path}/t", rows.schema).collect())) == [(1, ""), (2, None)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    stored = materialize_if_absent(spark, f"{tmp_path}/u", rows.schema, lambda: rows.mapInArrow(count, rows.schema))
    assert stored.count() == 2 and seen.value == 2


def test_later_requests_count_and_lines_have_their_own_reliability(spark, tmp_path):
    days = [dt.date.today() + dt.timedelta(days=400 + i) for i in range(40)]
    rows = [{"calendar_date": str(d), "line": line, "time_end": "08:10" if i == 3 and line == "Ligne bleue" else "08:05"}
            for i, d in enumerate(days) for line in ("Ligne verte", "Ligne bleue")]
    raw_incidents(spark, rows).write.parquet(f"{tmp_path}/incident_log.parquet")
    spark.createDataFrame([("1", f"{days[0]}T10:00:00", "Plainte", "current")],
                          "id_unique string, dds_date_creation string, nature string, source_extract string").write.parquet(f"{tmp_path}/request_log.parquet")
    joined = jobs.daily_with_requests(spark, str(tmp_path)).where(F.col("date") == days[0]).first()
    assert joined.complaint_count == 1
    scores = jobs.line_reliability_daily(spark, str(tmp_path))
    low = scores.where("reliability_score < 100").collect()
    assert [(r.date, r.line_name, r.reliability_score) for r in low] == [(days[3], "Blue", 50.0)]
