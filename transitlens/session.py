"""Where a job keeps the tables and checkpoints it writes."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local session without the setting (as in tests) gets a fresh temporary
    folder, which is then recorded as its checkpoint folder. On a cluster the
    setting is required: a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="transitlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def lasting_work_dir(spark: SparkSession) -> str:
    """The folder for results that later sessions use again.

    Spark gives every session its own folder below ``spark.checkpoint.dir``; this is the named folder itself.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_work_dir(spark)).rstrip("/")
