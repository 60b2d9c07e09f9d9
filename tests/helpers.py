"""Builders of small raw inputs for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_FIELDS = ("incident_id", "incident_type", "cause_primary", "symptom", "line", "time_start",
              "time_end", "duration_text", "calendar_date")


def raw_incidents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw incident rows with the nine used fields as text; missing keys are NULL."""
    defaults = {"incident_type": "T", "cause_primary": "Clientèle", "symptom": "x",
                "line": "Ligne verte", "time_start": "08:00", "time_end": "08:05",
                "duration_text": "05 à 09 min"}
    data = []
    for i, r in enumerate(rows):
        full = {"incident_id": f"T{i}", **defaults, **r}
        data.append(tuple(full.get(f) for f in RAW_FIELDS))
    return spark.createDataFrame(data, ", ".join(f"{f} string" for f in RAW_FIELDS))


def daily_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A daily series (date, incident_count, total_disruption_min)."""
    return spark.createDataFrame(rows, "date date, incident_count bigint, total_disruption_min double")
