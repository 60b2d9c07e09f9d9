"""Incrementally maintained daily tables over append-only landed logs.

A streaming aggregation keeps running per-date totals in Spark's state store;
each micro-batch emits the dates it changed (``update`` mode) and upserts them
into the daily table. The table is an update log partitioned by micro-batch id:
a batch replayed after a failure overwrites its own partition, so a restart from
the checkpoint neither loses nor double counts rows, and the current value of a
date is its row from the latest batch. Late rows of any age update their date;
there is no watermark because nothing may be dropped for lateness, and the state
holds one small row per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.cleaning import clean_incidents
from transitlens.sources.requests import count_requests, request_dates
from transitlens.sources.tables import is_single_file

BATCH_COLUMN = "batch_id"
#: Batches between two that hold every key.
FULL_EVERY = 50


def _latest(log: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the values of its latest batch."""
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def _log_since_full(spark: SparkSession, table_dir: str, schema: StructType, last: int) -> DataFrame:
    """The update log from the newest complete batch up to batch ``last``."""
    log = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
    return log.where(F.col(BATCH_COLUMN).between(last - last % FULL_EVERY, last))


def upsert_into(table_dir: str, key: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing a batch's changed rows as partition ``batch_id=<id>``.

    Every ``FULL_EVERY``-th batch writes the unchanged keys too, so readers skip all files before it.
    """
    table_dir = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id and batch_id % FULL_EVERY == 0:
            schema = StructType([*batch.schema.fields, StructField(BATCH_COLUMN, LongType())])
            before = _log_since_full(batch.sparkSession, table_dir, schema, batch_id - 1)
            rows = _latest(before.unionByName(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))),
                           key, [c for c in batch.columns if c != key])
        rows.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")
    return write


def read_upserted(spark: SparkSession, table_dir: str, key: str, values: list[str]) -> DataFrame:
    """Current table: per key, the values written by the latest batch."""
    log = spark.read.parquet(table_dir)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0] or 0
    return _latest(_log_since_full(spark, table_dir, log.schema, last), key, values)


def _start(agg: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert_into(table_dir, "date"))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of a table folder, or of a single-file table.

    A file source watches folders; a single-file table is watched through its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


DAILY_FACT_VALUES = ["incident_count", "total_disruption_min"]
REQUEST_COUNT_VALUES = ["complaint_count", "total_count", "information_count"]


def start_daily_facts_stream(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each arriving incident row and upsert per-date count and minutes."""
    schema = spark.read.parquet(source_path).schema
    incidents = clean_incidents(_source(spark, source_path, schema, max_files_per_trigger), config)
    agg = incidents.groupBy("date").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("total_disruption_min"),
    )
    return _start(agg, table_dir, checkpoint_dir, available_now)


def read_daily_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserted(spark, table_dir, "date", DAILY_FACT_VALUES)


def start_request_counts_stream(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    start: dt.date | None = dt.date(2019, 1, 1),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert per-date request counts as the request log arrives (no upper date bound)."""
    schema = spark.read.parquet(source_path).schema
    dated = request_dates(_source(spark, source_path, schema, max_files_per_trigger), start, None)
    return _start(count_requests(dated), table_dir, checkpoint_dir, available_now)


def read_request_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserted(spark, table_dir, "date", REQUEST_COUNT_VALUES)
