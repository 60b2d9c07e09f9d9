import os
from transitlens.operators.facts import daily_facts
from transitlens.sources.requests import request_daily_counts
from transitlens.streaming.daily import (read_request_counts,
                                         start_request_counts_stream)


def _land_in_parts(df, folder, parts):
    """Write a table as several Parquet files, one per part, in arrival order."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        # move the file into the watched folder under an ordered name
        (f,) = [x for x in os.listdir(os.path.join(folder, f"part{i}")) if x.endswith(".parquet")]
        os.replace(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"{i:03d}.parquet"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_request_stream_equals_batch_counts(spark, small_dir, tmp_path):
    src = f"{small_dir}/request_log.parquet"
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    start_request_counts_stream(spark, src, table, ckpt).awaitTermination()
    batch = request_daily_counts(spark.read.parquet(src), end=None)
    cols = ["date", "complaint_count", "total_count", "information_count"]
    assert _sorted(read_request_counts(spark, table).select(*cols)) == _sorted(batch.select(*cols))
