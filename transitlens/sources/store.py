"""Writing and reading result tables: CSV exports, layered tables, reuse of results."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlens.session import shared_work_dir

#: How exports mark a missing value, so that an empty text stays one.
NULL_TEXT = "\\N"


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header and ISO dates, replacing what is there."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("nullValue", NULL_TEXT)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("nullValue", NULL_TEXT)
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_optional(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a side table; a missing path gives an empty table with the right columns."""
    try:
        if fmt == "csv":
            df = read_csv_table(spark, path, schema)
        else:
            df = spark.read.schema(schema).format(fmt).load(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever a file under ``paths`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return hashlib.sha1(repr(tuple(map(str, row))).encode()).hexdigest()[:16]


def new_version(path: str) -> str:
    """A folder for one more version of the table at ``path``; earlier versions stay readable."""
    return f"{path.rstrip('/')}/run-{time.time_ns():020d}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version of the table at ``path``, None if there is none."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    run = files.agg(F.max(F.regexp_extract("path", r"/(run-\d{20})/", 1))).first()[0]
    return f"{path.rstrip('/')}/{run}" if run else None


def write_layer(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Store a table as the newest version of ``<root>/<layer>/<name>`` and read it back.

    Results read from an earlier version stay valid while a rerun writes the next one.
    """
    path = new_version(f"{root.rstrip('/')}/{layer}/{name}")
    df.write.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def read_layer(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a stored table."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    return spark.read.format(fmt).load(latest_version(spark, path) or path)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the work folder and read back, for results that are used several times."""
    path = f"{shared_work_dir(df.sparkSession)}/staged/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_absent(
    spark: SparkSession,
    path: str,
    schema: StructType,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Reuse the newest CSV result under ``path`` unless there is none or a refresh is asked.

    A fresh result is written as a new version and read back; an empty result is returned but not
    stored. ``build`` runs once: its rows are staged in the work folder before they are looked at.
    """
    stored = None if refresh else latest_version(spark, path)
    if stored:
        return read_csv_table(spark, stored, schema)
    fresh = staged(build())
    if fresh.isEmpty():
        return fresh
    stored = new_version(path)
    export_csv(fresh, stored)
    return read_csv_table(spark, stored, schema)
