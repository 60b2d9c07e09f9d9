"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from transitlens.session import shared_work_dir

#: While a table is written, Python functions get their rows in batches of about this many bytes, so that
#: memory does not grow with the length of texts.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under a new name and read back, which ends its lineage there."""
    path = f"{shared_work_dir(df.sparkSession)}/{name}-{uuid4().hex}"
    conf = df.sparkSession.conf
    usual = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)
