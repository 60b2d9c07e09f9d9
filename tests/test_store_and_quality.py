import datetime as dt

from pyspark.sql.types import DateType, LongType, StructField, StructType

from tests.helpers import raw_incidents
from transitlens.operators.quality import quality_gate
from transitlens.sources.store import export_csv, materialize_if_absent, read_optional

SCHEMA = StructType([StructField("date", DateType()), StructField("n", LongType())])


def test_csv_round_trip_and_reuse(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2020, 1, 2), 3)], SCHEMA)
    path = str(tmp_path / "t")
    export_csv(df, path)
    assert (tmp_path / "t").is_dir()
    text = "".join(p.read_text() for p in (tmp_path / "t").glob("*.csv"))
    assert "date,n" in text and "2020-01-02,3" in text
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(dt.date(2021, 1, 1), len(calls))], SCHEMA)

    results = str(tmp_path / "results")
    first = materialize_if_absent(spark, results, SCHEMA, build)
    again = materialize_if_absent(spark, results, SCHEMA, build)
    assert [tuple(r) for r in again.collect()] == [(dt.date(2021, 1, 1), 1)] and calls == [1]
    fresh = materialize_if_absent(spark, results, SCHEMA, build, refresh=True)
    assert [tuple(r) for r in fresh.collect()] == [(dt.date(2021, 1, 1), 2)] and calls == [1, 1]
    assert [tuple(r) for r in first.collect()] == [(dt.date(2021, 1, 1), 1)]
    assert [tuple(r) for r in materialize_if_absent(spark, results, SCHEMA, build).collect()] == [(dt.date(2021, 1, 1), 2)]
    missing = str(tmp_path / "missing")
    assert read_optional(spark, missing, SCHEMA).count() == 0
    empty = materialize_if_absent(spark, missing, SCHEMA, lambda: spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and not (tmp_path / "missing").exists()
