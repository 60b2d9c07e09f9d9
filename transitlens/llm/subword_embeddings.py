"""Text classification by averaged vectors of hashed words and character n-grams.

A text is the mean of the learned vectors of its character n-grams, words and word pairs; a softmax
layer turns that mean into class probabilities. Training is stochastic gradient descent in NumPy on
a bounded sample of labelled texts. Scoring adds up one number per class and n-gram over the whole
text, since the softmax layer of a mean is the mean of the layer's outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.text_blocks import IS_SPACE, LOWER, SMALL_BLOCK_BYTES, U64, Words, blocks, mix

SINGLE_SPACE = np.where(IS_SPACE, np.uint8(0x20), np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class SubwordClassifier:
    """Settings and, once fitted, the learned parameters.

    ``sample_rows`` bounds how many labelled texts of each class are learned from, and ``draws`` how
    many n-grams, spread evenly over its whole length, each of them contributes. Every one of the
    ``steps`` takes 32 texts, as many of each class.
    """

    gram_bytes: tuple[int, ...] = (3, 5)
    lower: bool = False
    bits: int = 18
    width: int = 16
    sample_rows: int = 3000
    draws: int = 1024
    steps: int = 2000
    rate: float = 0.5
    temperature: float = 1.0
    classes: tuple = ()
    table: np.ndarray = field(default=None, repr=False)
    bias: np.ndarray = field(default=None, repr=False)

    def gram_ids(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(bucket, text) of the texts' n-grams, one pair of arrays for each kind of n-gram."""
        words = Words(texts, lower=self.lower)
        data = SINGLE_SPACE[words.data].astype(np.uint64)
        owner = np.repeat(np.arange(len(words.n)), np.diff(words.at))
        shift = U64(64 - self.bits)
        for size in self.gram_bytes:
            n = len(data) - size + 1
            if n <= 0:
                continue
            value = np.full(n, size, np.uint64)
            for i in range(size):
                value = value << U64(8) | data[i:i + n]
            inside = owner[:n] == owner[size - 1:]
            yield ((value * U64(0x9E3779B97F4A7C15)) >> shift)[inside].astype(np.int64), owner[:n][inside]
        yield (words.hash >> shift).astype(np.int64), words.doc
        # A pair is hashed by the difference of its words, so any word said twice is the same pair.
        pair = mix(words.hash[1:] - words.hash[:-1] + U64(1)) >> shift
        inside = words.doc[1:] == words.doc[:-1]
        yield pair[inside].astype(np.int64), words.doc[1:][inside]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of class probabilities for each text; a text without n-grams gets the bias alone."""
        total = np.zeros((len(texts), len(self.classes)))
        count = np.zeros(len(texts))
        for ids, doc in self.gram_ids(texts):
            count += np.bincount(doc, minlength=len(texts))
            for c in range(len(self.classes)):
                total[:, c] += np.bincount(doc, self.table[c][ids], minlength=len(texts))
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)

    def sample(self, labelled: DataFrame) -> DataFrame:
        """About ``sample_rows`` rows of each ``label``, drawn by ``doc_id``."""
        counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
        share = F.coalesce(*[F.when(F.col("label") == k, F.lit(self.sample_rows / n)) for k, n in counts.items()], F.lit(0.0))
        return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def examples(self, drawn: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """Labels and some n-grams of sampled rows (doc_id, text, label)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, size=SMALL_BLOCK_BYTES):
                ids, doc = (np.concatenate(x) for x in zip(*self.gram_ids(block.column("text"))))
                ids = ids[np.argsort(doc, kind="stable")]
                at = np.r_[0, np.cumsum(np.bincount(doc, minlength=block.num_rows))]
                picks = [ids[a + (np.arange(min(self.draws, b - a)) * (b - a)) // min(self.draws, max(b - a, 1))]
                         for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("label").cast(pa.string()),
                     pa.array([x.astype(np.int32).tobytes() for x in picks], pa.binary())], names=["doc_id", "label", "grams"])

        rows = (drawn.select(F.col("doc_id").cast("long"), "text", "label")
                .mapInArrow(run, "doc_id long, label string, grams binary").collect())
        rows = sorted((r for r in rows if r["grams"]), key=lambda r: (r["doc_id"], r["label"], bytes(r["grams"])))
        return np.array([r["label"] for r in rows], object), [np.frombuffer(r["grams"], np.int32) for r in rows]

    def fit(self, labelled: DataFrame) -> SubwordClassifier:
        """Learn from a sample of the rows (doc_id, text, label)."""
        return self.learn(self.sample(labelled.where("label is not null and text is not null")))

    def learn(self, drawn: DataFrame, seed: int = 5) -> SubwordClassifier:
        """Learn from all rows (doc_id, text, label) of a sample; a fifth of them sets the temperature.

        With no usable row the result predicts the one class "" with probability 1.
        """
        labels, grams = self.examples(drawn)
        classes, target = np.unique(labels.astype(str), return_inverse=True) if len(labels) else (np.array([""]), np.zeros(0, int))
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / self.width, 1 / self.width, (1 << self.bits, self.width)).astype(np.float32)
        layer, bias = np.zeros((self.width, len(classes)), np.float32), np.zeros(len(classes), np.float32)
        order = rng.permutation(len(labels))
        checked, learned = order[:len(order) // 5], order[len(order) // 5:]
        by_class = [rows for c in range(len(classes)) if len(rows := learned[target[learned] == c])]
        for step in range(self.steps if by_class else 0):
            rows = np.array([rng.choice(by_class[c]) for c in rng.integers(0, len(by_class), 32)])
            # Few n-grams at a time, of changing number, so short texts are learned too.
            n = int(2 ** rng.uniform(3, 8.5))
            ids = np.stack([grams[r][rng.integers(0, len(grams[r]), n)] for r in rows])
            mean = vectors[ids].mean(1)
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            rate = self.rate * (1 - step / self.steps)
            back = (error @ layer.T * (-rate)).astype(np.float32)
            layer -= rate * mean.T @ error
            bias -= 0.1 * rate * error.sum(0)
            np.add.at(vectors, ids.ravel(), np.repeat(back / n, n, axis=0))
        fitted = replace(self, classes=tuple(classes.tolist()), table=np.ascontiguousarray((vectors @ layer).T), bias=bias)
        return replace(fitted, temperature=fitted.best_temperature([grams[r] for r in checked], target[checked]))

    def best_temperature(self, grams: list[np.ndarray], target: np.ndarray) -> float:
        """The divisor of the softmax inputs that makes held-back labels most likely."""
        if not grams:
            return 1.0
        raw = np.stack([self.table[:, g].mean(1) + self.bias for g in grams])
        loss = {t: -np.log(_softmax(raw / t)[np.arange(len(target)), target] + 1e-12).mean() for t in 2.0 ** np.arange(-4, 3, 0.5)}
        return float(min(loss, key=loss.get))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fold(key: str, parts: int) -> Column:
    """A stable part number from 0 to ``parts - 1`` for each value of column ``key``; null goes to 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(0))
