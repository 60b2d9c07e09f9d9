"""Alerts for lines with several incidents in quick succession, kept up to date while rows arrive.

The table holds every run of incidents that follow each other closely, also runs of one or two, since
a late row may join them. A micro-batch reads only the runs near its own incidents, merges them and
writes the changed ones as one partition; a run that became part of another is written with no
incidents. A batch that is replayed after a stop starts from the runs before it and overwrites its
own partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.cleaning import timed_incidents
from transitlens.operators.facts import line_name_of
from transitlens.streaming.daily import BATCH_COLUMN, _latest, _log_since_full, _source, read_upserted, upsert_into

#: Runs are known by line and first minute; ``moments`` are the minutes of their first incidents.
RUNS = "run struct<line_id:int,first:long>, last long, moments array<long>, incident_count long"
VALUES = ["last", "moments", "incident_count"]
ALERT_FROM = 3


def _hours(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(start / 60), F.floor(end / 60)))


def merged_runs(before: DataFrame, arrived: DataFrame, gap: int) -> DataFrame:
    """The runs that change when incidents (line_id, at) arrive, with their new values."""
    minutes = arrived.groupBy("line_id", "at").agg(F.count(F.lit(1)).alias("incident_count"))
    new = minutes.select(F.struct("line_id", F.col("at").alias("first")).alias("run"), F.col("at").alias("last"),
                         F.array_repeat("at", F.least("incident_count", F.lit(ALERT_FROM)).cast("int")).alias("moments"), "incident_count")
    touched = minutes.select("line_id", _hours(F.col("at") - gap, F.col("at") + gap).alias("hour")).distinct()
    near = (before.select("*", F.col("run.line_id").alias("line_id"), _hours(F.col("run.first"), F.col("last")).alias("hour"))
            .join(touched, ["line_id", "hour"], "left_semi").dropDuplicates(["run"]).select(*before.columns))
    in_order = Window.partitionBy("run.line_id").orderBy("run.first", "last")
    last = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("run.first") > last + gap, F.lit(True)).cast("int")
    merged = (near.unionByName(new).withColumn("begins", begins).withColumn("part", F.sum("begins").over(in_order))
              .groupBy("run.line_id", "part").agg(
                  F.min("run").alias("run"), F.max("last").alias("last"),
                  F.slice(F.sort_array(F.flatten(F.collect_list("moments"))), 1, ALERT_FROM).alias("moments"),
                  F.sum("incident_count").alias("incident_count"))
              .select(*before.columns))
    gone = near.join(merged.select("run"), "run", "left_anti").withColumn("incident_count", F.lit(0).cast("long"))
    return merged.unionByName(gone)


def start_burst_alerts(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    gap: int = 15,
    config: AnalysisConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the runs of incidents at most ``gap`` minutes apart up to date while the export arrives.

    Rows equal in id, line and minute are one incident, however far apart they arrive, so the ids of all
    incidents stay in the stream's state, spread over its partitions.
    """
    schema = spark.read.parquet(source_path).schema
    rows = timed_incidents(_source(spark, source_path, schema, max_files_per_trigger), config)
    at = (F.unix_date("date").cast("long") * 1440 + F.col("minute")).alias("at")
    incidents = rows.select("incident_id", "line_id", at).dropDuplicates(["incident_id", "line_id", "at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The limit tells the planner that the first batch has no runs to merge with, so it leaves out their joins.
        before = session.createDataFrame([], RUNS).limit(0)
        if batch_id:
            log = _log_since_full(session, table_dir, StructType.fromDDL(f"{RUNS}, {BATCH_COLUMN} long"), batch_id - 1)
            before = _latest(log, "run", VALUES).where("incident_count > 0")
        upsert_into(table_dir, "run")(merged_runs(before, batch, gap), batch_id)

    writer = incidents.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_burst_alerts(spark: SparkSession, table_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The alerts as they stand: one row for each run of at least three incidents."""
    def moment(minute: Column) -> Column:
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))

    line = F.col("run.line_id")
    return (read_upserted(spark, table_dir, "run", VALUES).where(F.col("incident_count") >= ALERT_FROM)
            .select(line.alias("line_id"), line_name_of(line, config).alias("line_name"), moment(F.col("run.first")).alias("started_at"),
                    moment(F.element_at("moments", ALERT_FROM)).alias("alerted_at"), moment(F.col("last")).alias("last_at"), "incident_count"))
