"""Full refresh from the raw incident export and weather file to bronze, silver and gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.cleaning import clean_incidents, clean_weather
from transitlens.operators.facts import daily_facts, line_daily_facts
from transitlens.operators.quality import quality_gate
from transitlens.operators.weather import daily_with_weather
from transitlens.sources.store import write_layer

log = logging.getLogger(__name__)


def in_source_order(raw: DataFrame) -> DataFrame:
    """The rows sorted by file and place in it, so that a copy in other files keeps their order."""
    place = ["_file", "_block", "_row"]
    return (raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_row"))
            .sort(*place).drop(*place))


def run_layers(
    spark: SparkSession,
    raw_incidents: DataFrame,
    raw_weather: DataFrame,
    root: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Write every layer under ``root`` and return (gold daily-with-weather, quality report).

    Each layer is read back from storage before the next is built. Every run writes a
    new version of every table, so reruns give the same tables and results of the run
    before stay readable. Failed quality checks are logged and reported,
    not raised.
    """
    bronze_inc = write_layer(raw_incidents, root, "bronze", "incident_log", fmt)
    bronze_wx = write_layer(in_source_order(raw_weather), root, "bronze", "weather_daily", fmt)

    incidents = write_layer(clean_incidents(bronze_inc, config), root, "silver", "clean_incidents", fmt)
    weather = write_layer(clean_weather(bronze_wx, config), root, "silver", "clean_weather", fmt)

    daily = write_layer(daily_facts(incidents), root, "gold", "fact_daily", fmt)
    write_layer(line_daily_facts(incidents, config=config), root, "gold", "fact_by_line", fmt)
    write_layer(weather, root, "gold", "fact_weather", fmt)
    joined = write_layer(daily_with_weather(daily, weather), root, "gold", "fact_joined", fmt)

    report = write_layer(quality_gate(bronze_inc, incidents, bronze_wx, config.start_date), root, "gold", "quality_report", fmt)
    failed = [r["check"] for r in report.where("NOT passed").select("check").collect()]
    if failed:
        log.warning("quality checks failed: %s", ", ".join(failed))
    return joined, report
