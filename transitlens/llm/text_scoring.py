"""How likely each text is: by word counts of the corpus, and by an attention model of token ids."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import packed
from transitlens.llm.attention_model import CONTEXT, GROUPS, SCORED, AttentionModel, neighbours, training_windows
from transitlens.llm.subword_ids import subword_ids
from transitlens.llm.text_blocks import U64, Words, blocks, mix
from transitlens.llm.work_tables import written

#: Stands for the end of a text among the hashes of words.
END = U64(1)
#: A word of more than this share of all tokens is frequent. There are at most 100,000 such words.
FREQUENT = 1e-5
#: Neighbours are counted over about this many bytes of token ids at a time.
COUNTED_BYTES = 4 << 20
#: Tasks send the vectors of so many tokens in one row.
SENT = 256

ENTRY = np.dtype([("text", "<u8"), ("n", "<i4")])
SUMS = np.dtype([("text", "<u8"), ("tokens", "<i4"), ("known", "<i4"), ("rows", "<i4"), ("log", "<f8")])


def encoded(docs: DataFrame, tokenizer_path: str, start_id: int, end_id: int) -> DataFrame:
    """The token ids of each text, and the word counts of each block of learned texts, in one pass.

    ``docs`` has ``text``, ``text_key`` and ``learned``. Rows with ``ids`` are texts; rows with a
    ``bucket`` hold packed word hashes and their counts.
    """
    buckets = packed.bucket_count(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_ids(tokenizer_path)
        for block in blocks(batches):
            ids, per_word, words = encoder.encode(block.column("text"), lower=True)
            at = np.r_[0, np.cumsum(per_word)][words.first]
            total = np.diff(at) + 2
            tokens = np.full(int(total.sum()), end_id, np.uint16)
            inner = np.ones(len(tokens), bool)
            ends = np.cumsum(total)
            tokens[ends - total] = start_id
            inner[ends - total] = inner[ends - 1] = False
            tokens[inner] = ids
            learned = block.column("learned").to_numpy(zero_copy_only=False)
            h, n = np.unique(np.r_[words.hash[learned[words.doc]], np.full(int(learned.sum()), END)], return_counts=True)
            counts = packed.pack(mix(h), buckets, word=h, n=n.astype(np.int64))
            rows, more = block.num_rows, counts.num_rows
            yield pa.RecordBatch.from_arrays(
                [block.column("text_key"), block.column("learned"), packed.binary_rows(tokens, np.r_[0, ends]),
                 pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.binary())], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(more, pa.int64()), pa.nulls(more, pa.bool_()), pa.nulls(more, pa.binary()),
                 counts.column("bucket"), counts.column("word"), counts.column("n")], names=names)

    names = ["text_key", "learned", "ids", "bucket", "word", "n"]
    return written(docs.select("text", "text_key", "learned").mapInArrow(
        run, "text_key long, learned boolean, ids binary, bucket int, word binary, n binary"), "encoded-texts")


def total_counts(counts: DataFrame) -> DataFrame:
    """(bucket, word, n): the packed counts of each bucket added up."""

    def add(table: pa.Table) -> pa.Table:
        word, n = packed.unpack(table, word=np.uint64, n=np.int64)
        word, inverse = np.unique(word, return_inverse=True)
        n = np.bincount(inverse, n).astype(np.int64)
        return pa.table({"bucket": table.column("bucket")[:1], "word": pa.array([word.tobytes()], pa.binary()), "n": pa.array([n.tobytes()], pa.binary()),
                         "tokens": [int(n.sum())], "words": [len(n)]})

    return written(packed.by_bucket(counts, add, "bucket int, word binary, n binary, tokens long, words long"), "word-counts")


def word_scores(docs: DataFrame, totals: DataFrame) -> DataFrame:
    """(text_key, n_tokens, n_known, train_tokens, base_score) of each text from corpus word counts.

    Frequent words are looked up where the text is; the others are sent to the task that has their
    count, so no task gets the rows of a word that is everywhere.
    """
    buckets = packed.bucket_count(docs.sparkSession)
    tokens, distinct = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("words")).first())

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = packed.unpack(batch, word=np.uint64, n=np.int64)
            some = n > FREQUENT * tokens
            yield pa.RecordBatch.from_arrays([pa.array(word[some].view(np.int64)), pa.array(n[some])], names=["word", "n"])

    frequent = totals.select("word", "n").mapInArrow(often, "word long, n long").toPandas()
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, known_n = known[order], frequent["n"].to_numpy(np.int64)[order]

    def look_up(word: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
        return np.where(keys[at] == word, n[at], 0)

    def sums(text: np.ndarray, **columns: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text), SUMS)
        out["text"] = text
        for name, values in columns.items():
            out[name] = values
        return out

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, rows = Words(block.column("text"), lower=True), block.num_rows
            key = block.column("text_key").to_numpy().view(np.uint64)
            word, doc = np.r_[words.hash, np.full(rows, END)], np.r_[words.doc, np.arange(rows)]
            n = look_up(word, known, known_n)
            here = n > 0
            log = np.bincount(doc[here], np.log10(n[here] + 0.5), rows)
            own = sums(key, tokens=words.n + 1, known=np.bincount(doc[here], minlength=rows), rows=1, log=log)
            asked = np.zeros(int((~here).sum()), ENTRY)
            asked["text"], asked["n"] = key[doc[~here]], 1
            for kind, part in ((1, packed.pack(mix(word[~here]), buckets, word=word[~here], row=asked)), (2, packed.pack(mix(key), buckets, word=key, row=own))):
                yield part.select(["bucket", "word", "row"]).append_column("kind", pa.array(np.full(part.num_rows, kind, np.int32)))

    def answer(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        keys, counts = packed.unpack(table.filter(pa.array(kind == 0)), word=np.uint64, row=np.int64)
        word, asked = packed.unpack(table.filter(pa.array(kind == 1)), word=np.uint64, row=ENTRY)
        own, = packed.unpack(table.filter(pa.array(kind == 2)), row=SUMS)
        n = look_up(word, keys, counts)
        text, inverse = np.unique(asked["text"], return_inverse=True)
        found = sums(text, known=np.bincount(inverse, n > 0, len(text)), log=np.bincount(inverse, np.log10(n + 0.5), len(text)))
        every = np.r_[own, found]
        return pa.Table.from_batches([packed.pack(mix(every["text"]), buckets, row=every).select(["bucket", "row"])])

    def add(table: pa.Table) -> pa.Table:
        row, = packed.unpack(table, row=SUMS)
        text, inverse = np.unique(row["text"], return_inverse=True)
        total = {name: np.bincount(inverse, row[name], len(text)) for name in ("tokens", "known", "rows", "log")}
        # Rows with equal keys have equal texts, and each has brought the same numbers.
        each = {name: values / total["rows"] for name, values in total.items()}
        return pa.table({"text_key": text.view(np.int64), "n_tokens": each["tokens"].round().astype(np.int64),
                         "n_known": each["known"].round().astype(np.int64),
                         "base_score": each["log"] - each["tokens"] * np.log10(tokens + 0.5 * (distinct + 1))})

    asked = docs.select("text", "text_key").mapInArrow(split, "bucket int, word binary, row binary, kind int")
    stored = totals.select("bucket", "word", F.col("n").alias("row"), F.lit(0).alias("kind"))
    answers = packed.by_bucket(asked.unionAll(stored), answer, "bucket int, row binary")
    return (packed.by_bucket(answers, add, "text_key long, n_tokens long, n_known long, base_score double")
            .withColumn("train_tokens", F.lit(int(tokens)).cast("long")))


def token_surroundings(learned: DataFrame, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's neighbours by group, and its count, over all ``ids`` of ``learned``."""
    names = [f"near_{g}" for g in range(GROUPS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, total = np.zeros((vocabulary, GROUPS), np.int64), np.zeros(vocabulary, np.int64)
        held, size = [], 0

        def add() -> None:
            ids = np.frombuffer(b"".join(held), np.uint16)
            near[:] += neighbours(ids, np.array([len(x) // 2 for x in held], np.int64), vocabulary)
            total[:] += np.bincount(ids, minlength=vocabulary)
            held.clear()

        for batch in batches:
            for text in batch.column("ids").to_pylist():
                held.append(text)
                size += len(text)
                if size > COUNTED_BYTES:
                    add()
                    size = 0
        add()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, total[seen], *near[seen].T.copy())], names=["id", "n", *names])

    counted = (learned.select("ids").mapInArrow(count, ", ".join(f"{x} long" for x in ("id", "n", *names)))
               .groupBy("id").agg(*(F.sum(x).alias(x) for x in ("n", *names))).toPandas())
    near, counts = np.zeros((vocabulary, GROUPS)), np.zeros(vocabulary)
    near[counted["id"].to_numpy(int)] = counted[names]
    counts[counted["id"].to_numpy(int)] = counted["n"]
    return near, counts


def text_windows(part: pa.RecordBatch, most: int | None = None) -> np.ndarray:
    """Windows to learn from: all of each text, or no more than ``most`` of each if given."""
    lengths = np.array([len(x) // 2 for x in part.column("ids").to_pylist()], np.int64)
    every = -(-(lengths - 1) // SCORED)
    phase = part.column("text_key").to_numpy(zero_copy_only=False) >> 20 & 0xFFFFFF
    return training_windows(packed.unpack(part, ids=np.uint16)[0], lengths, every if most is None else np.minimum(every, most), phase)


def fit_attention(texts: DataFrame, vocabulary: int, sample_texts: int = 6000, windows: int = 6) -> AttentionModel:
    """Classes of tokens from all learned texts, and attention and token vectors trained on every window of them.

    Training starts with some windows of about ``sample_texts`` texts in one task. From there every task goes on
    with all windows of its own texts.
    """
    learned = texts.where("learned").select("text_key", "ids")
    near, counts = token_surroundings(learned, vocabulary)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = text_windows(part, windows)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["rows"])

    share = sample_texts / max(learned.count(), 1)
    picked = learned.where(F.pmod(F.xxhash64("text_key"), F.lit(1 << 30)) < share * (1 << 30))
    rows = np.frombuffer(b"".join(bytes(r["rows"]) for r in picked.mapInArrow(sample, "rows binary").collect()), np.int32)
    rows = rows.reshape(-1, CONTEXT + SCORED + 1)
    rows = rows[np.lexsort(rows.T)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            model = AttentionModel().fit(rows, near, counts)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # In a task, where NumPy has one thread: on many, products this small mostly wait for each other.
    start = texts.sparkSession.range(0, 1, 1, 1).mapInArrow(fit, "model binary").collect()
    return trained_on_all(learned, pickle.loads(start[0]["model"]))


def trained_on_all(learned: DataFrame, model: AttentionModel, rate: float = 0.002) -> AttentionModel:
    """``model`` trained on every window of all texts: the mean of what the tasks learn from their texts.

    Weights are the mean over all that tasks pass through. A token's vector counts as often as the task has
    seen the token. What a task sends is as long as the model, whatever the size of its texts.
    """
    width, vocabulary = model.width, len(model.token_class)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moments, held, rng = copy(model), {}, [], np.random.default_rng(model.seed)
        own.p = model.p | {"x": model.p["x"].copy()}
        total, steps, seen = np.zeros(len(own.weights())), 0, np.zeros(vocabulary, np.int64)

        def learn(rows: np.ndarray) -> int:
            own.step(rows, moments, rate)
            total[:] += own.weights() * len(rows)
            return len(rows)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                fresh = rng.permutation(text_windows(batch.slice(at, 256)))
                seen += np.bincount(fresh[:, :-1].ravel() + 1, minlength=vocabulary + 1)[1:]
                rows = np.concatenate([*held, fresh])
                whole = len(rows) // own.batch * own.batch
                steps += sum(learn(rows[first:first + own.batch]) for first in range(0, whole, own.batch))
                held = [rows[whole:]]
        if held and len(held[0]):
            steps += learn(held[0])
        if steps:
            vectors = np.c_[seen, own.p["x"]].astype(np.float32)
            sent = [np.r_[steps, total / steps].astype(np.float32), *(vectors[at:at + SENT] for at in range(0, vocabulary, SENT))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sent), dtype=np.int32)), pa.array([x.tobytes() for x in sent], pa.binary())], names=["part", "learnt"])

    def add(table: pa.Table) -> pa.Table:
        total = 0
        for row in table.column("learnt"):
            values = np.frombuffer(row.as_buffer(), np.float32).astype(float)
            values = values.reshape(-1, width + 1 if table.column("part")[0].as_py() else len(values))
            total = total + np.c_[values[:, :1], values[:, :1] * values[:, 1:]]
        return pa.table({"part": table.column("part")[:1], "learnt": pa.array([total.tobytes()], pa.binary())})

    sums = (learned.mapInArrow(train, "part int, learnt binary").groupBy("part").applyInArrow(add, "part int, learnt binary")
            .orderBy("part").collect())
    if sums:
        weights, *vectors = (np.frombuffer(r["learnt"]) for r in sums)
        model.set_weights(weights[1:] / weights[0])
        vectors = np.concatenate(vectors).reshape(-1, width + 1)
        known = vectors[:, 0] > 0
        model.p["x"][known] = vectors[known, 1:] / vectors[known, :1]
    return model


def attention_scores(texts: DataFrame, model: AttentionModel) -> DataFrame:
    """(text_key, score): the model's log10 probability of each distinct text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths = np.array([len(x) // 2 for x in part.column("ids").to_pylist()])
                score = model.log10_scores(packed.unpack(part, ids=np.uint16)[0], lengths)
                yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array(score)], names=["text_key", "score"])

    return texts.select("text_key", "ids").mapInArrow(run, "text_key long, score double").groupBy("text_key").agg(F.first("score").alias("score"))


def scored_texts(docs: DataFrame, tokenizer_path: str, start_id: int = 49406, end_id: int = 49407) -> DataFrame:
    """``docs`` (doc_id, text, learned) without the text but with word counts and both scores.

    ``learned`` marks the rows to learn from. Both scores are log10 probabilities of the lower-cased
    (A to Z) text and its end, so longer texts score lower. A null text counts as empty: only its end
    is scored. Rows that repeat are scored alike.
    """
    keyed = docs.select("doc_id", "learned", F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    every = encoded(keyed, tokenizer_path, start_id, end_id)
    texts = every.where("ids is not null")
    base = word_scores(keyed, total_counts(every.where("bucket is not null").select("bucket", "word", "n")))
    scores = attention_scores(texts, fit_attention(texts, end_id + 1))
    return keyed.select("doc_id", "learned", "text_key").join(base.join(scores, "text_key"), "text_key").drop("text_key")
