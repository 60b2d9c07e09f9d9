"""Grouping many small records by a 64-bit key without one Spark row for each of them.

A task packs the records of a block into one binary row for each bucket of keys. Spark shuffles
the rows by bucket, and the receiving task groups the records with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, so a bucket is as small as one of them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch ``bounds[i]:bounds[i + 1]`` of a contiguous array."""
    values = np.ascontiguousarray(values)
    at = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(values)])


def pack(key: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows (bucket, key, further columns) that hold the records of one block."""
    bucket = (key >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    bounds = np.r_[begins, len(bucket)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[begins].astype(np.int32)), *(binary_rows(c[order], bounds) for c in (key, *columns.values()))],
        names=["bucket", "key", *columns])


def unpack(table: pa.Table | pa.RecordBatch, **kinds: type) -> list[np.ndarray]:
    """The arrays that the binary columns of several rows hold, joined."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def lists_by(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(owner, its values as one binary), sorted by owner."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, np.int64)
    return owner[begins], binary_rows(values[order], np.r_[begins, len(owner)])


def by_bucket(rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` (Arrow table to Arrow table) to all rows of each bucket."""
    return rows.groupBy("bucket").applyInArrow(function, schema)
