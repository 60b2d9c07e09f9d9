"""Words, shingles and windows of many texts at once, as NumPy arrays over their UTF-8 bytes.

Inside a task the texts of an Arrow batch lie in one byte buffer, so splitting and hashing run as
a few array operations over all of them instead of a Python loop per word.

A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are cut into groups of about this many bytes, which bounds the arrays of one step.
BLOCK_BYTES = 2 << 20
#: For steps that keep many numbers for every byte.
SMALL_BLOCK_BYTES = BLOCK_BYTES // 4

U64 = np.uint64
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_NEWLINE = np.arange(256) == 0x0A
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(7)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = U64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, _STEP | U64(1), np.uint64))])
    return _powers


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    array = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.r_[0, np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def release_memory() -> None:
    """Give back what Arrow and NumPy have freed, which an idle worker would keep through later steps."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class Words:
    """The words of several texts.

    ``start`` and ``end`` are byte positions, ``doc`` the text each word belongs to, ``first`` the
    number of words before each text (one more entry than texts), ``hash`` a 64-bit value that is
    equal for equal words. With other ``breaks`` than white space the runs between those are split
    off instead, such as lines.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, breaks: np.ndarray = IS_SPACE):
        data, self.at = text_bytes(texts)
        self.data = data = LOWER[data] if lower else data
        solid = ~breaks[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = solid
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = solid
        before[self.at] = False
        after[self.at] = False
        self.start = np.flatnonzero(solid & ~before[:-1])
        self.end = np.flatnonzero(solid & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.n = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.n)), self.n)
        lengths = self.end - self.start
        self.hash = np.zeros(len(lengths), np.uint64)
        if len(lengths):
            begins = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
            codes = _BYTE_CODES[data[solid]] * _power_table(int(lengths.max()))[place]
            self.hash = mix(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` consecutive words of one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.zeros(n, np.uint64)
        for i in range(size):
            h = h * (_STEP | U64(1)) + self.hash[i:i + n]
        inside = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return inside, mix(h[inside] + U64(size))

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of the distinct ``size``-word shingles, sorted by text.

        A text with fewer words has one shingle, all its words; a text without words has none.
        """
        at, h = self.windows(size)
        doc, hashes = [self.doc[at]], [h]
        for n in range(1, size):
            short = np.flatnonzero(self.n == n)
            value = np.zeros(len(short), np.uint64)
            for i in range(n):
                value = value * (_STEP | U64(1)) + self.hash[self.first[short] + i]
            doc.append(short)
            hashes.append(mix(value + U64(n)))
        doc, h = np.concatenate(doc), np.concatenate(hashes)
        order = np.lexsort((h, doc))
        doc, h = doc[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
        return doc[new], h[new]


def per_text(reduce: np.ufunc, values: np.ndarray, counts: np.ndarray, empty) -> np.ndarray:
    """``reduce`` over each text's consecutive values; ``empty`` for a text without any."""
    out = np.full((len(counts), *values.shape[1:]), empty, values.dtype)
    some = counts > 0
    if some.any():
        out[some] = reduce.reduceat(values, (np.cumsum(counts) - counts)[some], axis=0)
    return out
