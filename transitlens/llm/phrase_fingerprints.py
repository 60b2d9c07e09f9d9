"""Fingerprints of texts from the phrases that a Lempel-Ziv compressor would put in its dictionary.

A text is cut into the shortest phrases that did not occur before as a phrase. Texts that compress
well together have many phrases in common. Their shares are compared by signatures: every hashed
phrase falls into one of 256 slots, and of each slot's smallest hash six bits are kept as a letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitlens.llm.text_blocks import U64, blocks, mix

SLOTS = 256
LETTERS = np.frombuffer((string.ascii_letters + string.digits + "-_").encode(), np.uint8)
EMPTY = np.iinfo(np.uint64).max


def phrases(data: bytes) -> set[bytes]:
    """The dictionary phrases of ``data``; what is left at its end belongs to an earlier phrase."""
    found: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        if (phrase := data[start:end]) not in found:
            found.add(phrase)
            start = end
    return found


def signatures(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of ``SLOTS`` letters for each of ``n`` sets of hashes; ``owner`` tells whose each is."""
    hashes = mix(hashes + U64(1))
    least = np.full(n * SLOTS, EMPTY)
    np.minimum.at(least, owner * SLOTS + (hashes >> U64(56)).astype(np.int64), hashes & U64((1 << 56) - 1))
    least = least.reshape(n, SLOTS)
    away = np.zeros((n, SLOTS), np.uint64)
    step = 1
    while step < SLOTS:
        # A slot without a phrase takes the value of the next one that has any, marked by the distance.
        empty = least == EMPTY
        least = np.where(empty, np.roll(least, -step, 1), least)
        away = np.where(empty, np.roll(away, -step, 1) + U64(step), away)
        step *= 2
    return LETTERS[(mix(least + (away << U64(56))) >> U64(58)).astype(np.int64)]


def fingerprinted(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` added as column ``name``.

    The whole text counts. Equal texts get equal fingerprints of 256 letters; null and empty texts
    get an empty one. Rows are looked at one by one, so repeated rows and ids do not matter. An
    input column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            found = [np.fromiter(map(crc32, x), np.uint64, len(x)) for x in
                     (phrases(t or b"") for t in block.column(text).cast(pa.binary()).to_pylist())]
            sizes = np.array([len(x) for x in found])
            rows = signatures(np.concatenate(found), np.repeat(np.arange(len(found)), sizes), len(found))
            at = np.r_[0, np.cumsum((sizes > 0) * SLOTS)].astype(np.int32)
            prints = pa.Array.from_buffers(pa.string(), len(found), [None, pa.py_buffer(at), pa.py_buffer(rows[sizes > 0])])
            yield pa.RecordBatch.from_arrays([*block.columns, prints], names=[*block.schema.names, name])

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """About the share of phrases that two fingerprinted texts have in common, from 0 to 1.

    The standard error is at most 0.03 for long texts. Equal fingerprints give 1, an empty one beside another 0.
    """
    same = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, one: total + F.coalesce(one, F.lit(0)))
    by_chance = 1 / len(LETTERS)
    share = F.greatest(F.lit(0.0), (same / SLOTS - by_chance) / (1 - by_chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(share)
