"""The daily weather file as landed: a comma-separated CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text; the stored flag columns are recomputed by the cleaner."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"').csv(path)
    return raw.select(*[F.col(f"`{c}`").alias(c.replace("﻿", "").strip()) for c in raw.columns])
