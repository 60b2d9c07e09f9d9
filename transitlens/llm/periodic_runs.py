"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that many places apart are equal, and no
neighbouring word continues it. Words are appended to catchers, one for every completed block of a
power of two. While the block after next is appended, each word advances its catcher: the words
before it are compared with those before the block, and those from it on with the block. Where the
two comparisons together span the distance, a square (the same words twice in a row) is caught, and
squares of one stretch are one run. Blocks of ``b`` words catch the periods from ``b`` to ``2 b - 1``,
so the work grows with the number of words times its logarithm, whatever repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from transitlens.llm.text_blocks import U64, Words, blocks, mix

BASE = 0x9E3779B97F4A7C15
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[U64(1), np.full(n, base, np.uint64)])


class Stretches:
    """Compares stretches of a sequence of 64-bit values by hashes taken from running sums."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.sums = np.r_[U64(0), np.cumsum(values * _powers(BASE, self.n)[:-1])]
        self.back = _powers(pow(BASE, -1, 1 << 64), self.n)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the values from ``start`` up to ``end``."""
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from every place on."""
        return (self.sums[size:] - self.sums[:self.n + 1 - size]) * self.back[:self.n + 1 - size]

    def equal(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` values from ``a`` and from ``b`` on are the same; false beyond the ends."""
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size <= self.n)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        size = np.where(inside, size, 0)
        return inside & (self.between(a, a + size) == self.between(b, b + size))

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """How many values, ``most`` at the utmost, agree before ``a`` and ``b``, and from them on."""
        before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for bit in reversed(range(most.bit_length())):
            size = 1 << bit
            before += size * self.equal(a - before - size, b - before - size, size)
            after += size * self.equal(a + after, b + after, size)
        return before, after


def find_runs(values: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of all runs of ``least`` values or more, sorted by start and period.

    ``longest`` bounds a run's length, as the longest text among ``values`` does.
    """
    text = Stretches(values)
    caught = [np.zeros((3, 0), np.int64)]
    block = 1
    while 2 * block <= longest:
        # Of the agreeing words of a run, half lie on one side of the place where it is caught.
        half = (max(block, least - 2 * block + 1) + 1) // 2
        if half > len(values):
            break
        hashes = text.windows(half)
        here = np.zeros(0, np.int64)
        for shift in (0, half):
            rows = len(hashes) + shift
            rows += -rows % block
            grid = np.zeros(rows, np.uint64)
            grid[shift:shift + len(hashes)] = hashes
            grid = grid.reshape(-1, block)
            same = np.flatnonzero(grid[1:] == grid[:-1, :1]) + block
            here = np.union1d(here, same[(same < len(values) + 1) & (same // block * block - block >= shift)])
        start = here // block * block - block
        before, after = text.common(start, here, longest)
        period = here - start
        square = (before + after >= period) & (before + after + period >= least)
        caught.append(np.stack([start - before, here + after, period])[:, square])
        block *= 2
    start, end, period = np.concatenate(caught, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(words: Words, stays: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by one space."""
    kept = np.flatnonzero(stays)
    follows = np.r_[words.doc[kept[1:]] == words.doc[kept[:-1]], np.zeros(min(len(kept), 1), bool)]
    size = len(words.data) + 2
    marks = np.bincount(words.start[kept], minlength=size) - np.bincount(words.end[kept] + follows, minlength=size)
    shown = np.cumsum(marks)[:len(words.data)] > 0
    data = words.data.copy()
    data[words.end[kept[follows]]] = 0x20
    at = np.r_[0, np.cumsum(shown)][words.at].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.n), [None, pa.py_buffer(at), pa.py_buffer(data[shown])])


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period), counted in words from 0, of every run of at least
    ``least`` words that holds its period twice, sorted by start, then period. ``collapsed`` is the
    text once each run is cut to its first period, its words joined by one space. Null, empty and
    blank texts have no words, no runs and an empty ``collapsed``. Rows are looked at one by one, so
    repeated rows and ids do not matter. Input columns named like the new ones are replaced. Words
    are told apart by 64-bit hashes.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()),
                         StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"))
            # A value of its own after every text ends all runs there.
            place = np.arange(len(words.hash)) + words.doc
            values = mix(np.arange(1, len(words.hash) + len(words.n) + 1, dtype=np.uint64))
            values[place] = words.hash
            start, end, period = find_runs(values, int(words.n.max(initial=0)), least)
            doc = np.searchsorted(words.first[1:] + np.arange(1, len(words.n) + 1), start, "right")
            size = len(values) + 1
            gone = np.cumsum(np.bincount(start + period, minlength=size) - np.bincount(end, minlength=size))[place] > 0
            fields = [pa.array(x) for x in (start - words.first[doc] - doc, end - start, period)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(words.n) + 1)).astype(np.int32)),
                                             pa.StructArray.from_arrays(fields, names=RUN.names))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(words.n), lists, _joined(words, ~gone)],
                                             names=[*block.schema.names, "n_words", "runs", "collapsed"])

    return docs.mapInArrow(run, schema)
