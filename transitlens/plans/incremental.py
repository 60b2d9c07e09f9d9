"""Bring refreshed tables up to date with a re-published export by redoing only the dates it changed.

Every refresh has a version. It writes the rows of the changed dates under that version and, last of
all, the list of these dates. A date's rows are those of the newest version that lists it, so a
refresh that was stopped half-way is never read, dates can vanish without deleting a file, and
results of the refresh before stay readable until the new list is there.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.cleaning import INCIDENT_COLUMNS, WEATHER_COLUMNS, clean_incidents, clean_weather
from transitlens.operators.facts import daily_facts, line_daily_facts
from transitlens.operators.quality import quality_gate
from transitlens.operators.weather import daily_with_weather
from transitlens.plans.refresh import in_source_order
from transitlens.sources.store import read_optional, staged, write_layer

LISTED = "version long, date date, rows long, print_a decimal(38,0), print_b decimal(38,0), weather long"
#: Tables kept by date: layer of each.
BY_DATE = {"clean_incidents": "silver", "fact_daily": "gold", "fact_by_line": "gold", "fact_joined": "gold"}


def _listed(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of every date that any finished refresh lists; ``rows`` is 0 for dates that are gone."""
    from pyspark.sql.types import StructType
    entries = read_optional(spark, f"{root}/refreshed_dates/*", StructType.fromDDL(LISTED), "parquet")
    newest = F.max_by(F.struct("version", "rows", "print_a", "print_b", "weather"), "version").alias("newest")
    return entries.groupBy("date").agg(newest).select("date", "newest.*")


def read_refreshed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of :data:`BY_DATE` as the last finished refresh left it."""
    rows = spark.read.parquet(f"{root}/{BY_DATE[name]}/{name}/by_date")
    return rows.join(_listed(spark, root).select("date", "version"), ["date", "version"]).select(*[c for c in rows.columns if c != "version"])


def _prints(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Per date the number of rows and two sums of row hashes, equal only for the same rows, and a hash of its weather."""
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *_nulls_apart(INCIDENT_COLUMNS)).cast("decimal(20,0)")).cast("decimal(38,0)")

    rows = incidents.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), total(1).alias("print_a"), total(2).alias("print_b"))
    return rows.join(weather.select("date", F.xxhash64(*_nulls_apart(WEATHER_COLUMNS)).alias("weather")), "date", "left")


def _nulls_apart(columns: tuple[str, ...]) -> list[Column]:
    """The columns and which of them are null, since a hash passes over nulls."""
    return [*map(F.col, columns), F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])]


def refresh_changed_dates(spark: SparkSession, raw_incidents: DataFrame, raw_weather: DataFrame, root: str,
                          config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh the tables under ``root`` from a whole new export, and list the dates whose incidents changed.

    The first refresh of a folder writes all dates. Per changed date, the result has the number of
    incidents and the disruption minutes before and after, 0 where the date has none. Dates with new
    weather only are redone too, but not listed. Bronze, weather and quality tables are written whole.
    """
    root = root.rstrip("/")
    bronze = write_layer(raw_incidents, root, "bronze", "incident_log")
    bronze_weather = write_layer(in_source_order(raw_weather), root, "bronze", "weather_daily")
    weather = write_layer(clean_weather(bronze_weather, config), root, "silver", "clean_weather")
    write_layer(weather, root, "gold", "fact_weather")

    incidents = clean_incidents(bronze, config)
    new, old = _prints(incidents, weather).alias("new"), _listed(spark, root).where("rows > 0").alias("old")
    same = F.expr("new.rows <=> old.rows and new.print_a <=> old.print_a and new.print_b <=> old.print_b")
    compared = new.join(old, F.expr("new.date = old.date"), "full").withColumn("same", same)
    changed = staged(compared.where("not same or not new.weather <=> old.weather").select(
        F.coalesce("new.date", "old.date").alias("date"), "same", F.coalesce("new.rows", F.lit(0).cast("long")).alias("rows"),
        "new.print_a", "new.print_b", "new.weather"))

    version = time.time_ns()

    def redo(name: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{BY_DATE[name]}/{name}/by_date/version={version}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    redone = redo("clean_incidents", incidents.join(changed.select("date"), "date", "left_semi").select(*INCIDENT_COLUMNS))
    daily = redo("fact_daily", daily_facts(redone))
    redo("fact_by_line", line_daily_facts(redone, config=config))
    redo("fact_joined", daily_with_weather(daily, weather))

    before = read_refreshed(spark, root, "fact_daily").select(
        "date", F.col("incident_count").alias("old_incident_count"), F.col("total_disruption_min").alias("old_disruption_min"))
    result = staged(changed.where("not same").select("date").join(before, "date", "left").join(daily, "date", "left")
                    .select("date", "old_incident_count", "incident_count", "old_disruption_min", "total_disruption_min").fillna(0))
    changed.select(F.lit(version).alias("version"), "date", "rows", "print_a", "print_b", "weather").write.parquet(
        f"{root}/refreshed_dates/{version}")
    write_layer(quality_gate(bronze, read_refreshed(spark, root, "clean_incidents"), bronze_weather, config.start_date), root, "gold", "quality_report")
    return result
