"""Passages that earlier documents already hold, found by doubling the window length.

Windows of a short length are looked up first. Only where one of them is repeated in another
document is the text looked at again with windows twice as long, and so on up to the wanted length.
Of the short windows, each longer one is represented by the smallest hash inside it, which equal
passages share, so the first level moves a small part of the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlens.llm import packed
from transitlens.llm.text_blocks import Words, blocks, mix, release_memory

#: Windows of up to this many words start the doubling.
FIRST_WORDS = 8


def window_lengths(words: int) -> list[int]:
    """The lengths looked up one after another: each is half of the next, rounded up."""
    lengths = [words]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _inner_minimum(words: Words, inner: int, outer: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, smallest hash of the ``inner``-word windows inside) of all ``outer``-word windows."""
    at, h = words.windows(inner)
    spans = outer - inner + 1
    n = len(at) - spans + 1
    if n <= 0:
        return at[:0], h[:0]
    least = h[:n].copy()
    for i in range(1, spans):
        np.minimum(least, h[i:i + n], out=least)
    whole = at[spans - 1:] - at[:n] == spans - 1
    whole &= words.doc[at[:n]] == words.doc[at[spans - 1:]]
    return at[:n][whole], least[whole]


def _listed(doc: np.ndarray, h: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each (text, hash) is in the list of its text."""
    lists = lists.fill_null(b"").to_pylist()
    known = np.frombuffer(b"".join(lists), np.uint64)
    owner = np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists])
    return np.isin(mix(h + mix(doc.astype(np.uint64))), mix(known + mix(owner.astype(np.uint64))))


def _repeated(docs: DataFrame, before: int | None, length: int, after: int | None) -> DataFrame:
    """(id, hashes): what the next level needs of the windows of ``length`` words that are repeated.

    With ``after``, these are the smallest hashes of the ``after``-word windows, for every document
    that shares them with another; without, the windows that a smaller id has too.
    """
    buckets = packed.bucket_count(docs.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"))
            at, h = _inner_minimum(words, length, after) if after else words.windows(length)
            if before:
                starts, inner = _inner_minimum(words, before, length)
                found = np.zeros(len(words.hash) + 1, np.int64)
                found[starts[_listed(words.doc[starts], inner, block.column("hashes"))] + 1] = 1
                found = np.cumsum(found)
                spans = after - length + 1 if after else 1
                open_ = found[at + spans] - found[at] == spans
                at, h = at[open_], h[open_]
            doc = block.column("id").to_numpy(zero_copy_only=False)[words.doc[at]]
            for rows, kind in _split(*_shared(h, doc, bool(after)), buckets):
                yield rows.append_column("kind", pa.array(np.full(rows.num_rows, kind, np.int32)))
        release_memory()

    def meet(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        h, doc = packed.unpack(table.filter(pa.array(kind == 0)), key=np.uint64, doc=np.int64)
        _, _, found, owner = _shared(h, doc, bool(after))
        known, holder = packed.unpack(table.filter(pa.array(kind == 1)), value=np.uint64, doc=np.int64)
        found, owner = np.r_[found, known], np.r_[owner, holder]
        return pa.Table.from_batches([packed.pack(mix(owner.astype(np.uint64)), buckets, value=found, doc=owner)
                                      .select(["bucket", "value", "doc"])])

    def by_document(table: pa.Table) -> pa.Table:
        found, owner = packed.unpack(table, value=np.uint64, doc=np.int64)
        ids, lists = packed.lists_by(owner, found)
        return pa.table({"id": pa.array(ids), "hashes": lists})

    rows = docs.mapInArrow(spread, "bucket int, key binary, value binary, doc binary, kind int")
    answers = packed.by_bucket(rows, meet, "bucket int, value binary, doc binary")
    return packed.by_bucket(answers, by_document, "id long, hashes binary")


def _shared(h: np.ndarray, doc: np.ndarray, all_holders: bool) -> tuple[np.ndarray, ...]:
    """(hash, smallest document) of each hash, and (hash, document) where it is known to be repeated."""
    order = np.lexsort((doc, h))
    h, doc = h[order], doc[order]
    new = np.r_[True, h[1:] != h[:-1]][:len(h)]
    first = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    later = doc != doc[first][run]
    distinct = later & np.r_[True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])][:len(h)]
    if all_holders:
        several = np.zeros(len(first), bool)
        several[run[later]] = True
        distinct[first[several]] = True
    return h[first], doc[first], h[distinct], doc[distinct]


def _split(h: np.ndarray, doc: np.ndarray, known: np.ndarray, holder: np.ndarray, buckets: int):
    """Rows of hashes that other tasks may hold too, and of repeats already known in this block."""
    open_ = packed.pack(h, buckets, doc=doc)
    yield open_.add_column(2, "value", pa.nulls(open_.num_rows, pa.binary())), 0
    known = packed.pack(mix(holder.astype(np.uint64)), buckets, value=known, doc=holder)
    yield known.set_column(1, "key", pa.nulls(known.num_rows, pa.binary())), 1


def without_repeats(docs: DataFrame, words: int = 13) -> DataFrame:
    """``docs`` with ``text`` cut, and with ``n_words`` and ``n_removed`` (both of the input text).

    A word goes if a window of ``words`` consecutive words that covers it also starts in a document
    with a smaller ``doc_id``. All windows are judged on the input. What stays keeps its spacing. A
    null text stays null with 0 words, and texts shorter than a window stay whole. Rows without an
    id are returned unchanged and repeat nothing. Rows that repeat an id do not count as repeats of
    each other. Input columns named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "id", "hashes")
    known = docs.where("doc_id is not null").withColumn("id", F.col("doc_id").cast("long"))
    lengths, found = window_lengths(words), None
    for before, length, after in zip([None, *lengths], lengths, [*lengths[1:], None]):
        looked_at = known if found is None else known.join(found, "id")
        found = _repeated(looked_at, before, length, after)
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            split = Words(block.column("text"))
            at, h = split.windows(words)
            hit = at[_listed(split.doc[at], h, block.column("hashes"))]
            n = len(split.hash)
            gone = np.cumsum(np.bincount(hit, minlength=n + 1) - np.bincount(hit + words, minlength=n + 1))[:n] > 0
            stop = np.minimum(np.r_[split.start[1:], len(split.data)][:n], split.at[split.doc + 1])
            size = len(split.data) + 1
            dropped = np.cumsum(np.bincount(split.start[gone], minlength=size) - np.bincount(stop[gone], minlength=size))
            stays = dropped[:-1] == 0
            at = np.r_[0, np.cumsum(stays)][split.at].astype(np.int32)
            text = pa.Array.from_buffers(pa.string(), block.num_rows, [None, pa.py_buffer(at), pa.py_buffer(split.data[stays])])
            text = pc.if_else(block.column("text").is_valid(), text, None)
            columns = {name: block.column(name) for name in names} | {"text": text}
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), pa.array(split.n), pa.array(np.bincount(split.doc[gone], minlength=block.num_rows))],
                names=[*columns, "n_words", "n_removed"])
        release_memory()

    nameless = docs.where("doc_id is null").withColumn("hashes", F.lit(None).cast("binary"))
    return (known.join(found, "id", "left").select(*names, "hashes").unionAll(nameless.select(*names, "hashes"))
            .mapInArrow(cut, schema))
