"""Words that differ by one letter, and the common spelling that each rare one stands for.

All words form a trie, and all words read backwards another one. A word with one letter skipped is
a pair of trie nodes: the one its beginning leads to and the one its end leads to. A word with
nothing skipped is such a pair at every place between two letters. Two words meet at an equal pair
exactly if one letter is replaced, inserted or deleted, so neighbours are found by joining pairs of
integers. A node's number is a hash of the way to it, so that all tasks number the nodes alike. At
most one word for each letter of the alphabet meets at a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.periodic_runs import Stretches
from transitlens.llm.text_blocks import Words, blocks, mix, text_bytes
from transitlens.llm.work_tables import written

#: How a word takes part in a pair of nodes. Of equal letters in a row only the first may be deleted,
#: so two words meet at one pair only.
WHOLE, REPLACED, REPLACED_OR_DELETED = 0, 1, 2

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = True


def _one_byte_letters(texts: pa.Array) -> pa.Array:
    """The texts with one byte for each character: its code up to U+00FF if it is a letter, else 0."""
    data, at = text_bytes(texts)
    # In UTF-8, U+00C0 to U+00FF are the byte C3 and a second one, which is 64 less than the code.
    second = np.r_[False, data[:-1] == 0xC3][:len(data)]
    codes = np.where(second, data | 0x40, np.where(data < 0x80, data, 0)).astype(np.uint8)
    codes[~IS_LETTER[codes]] = 0
    stays = data != 0xC3
    places = np.r_[0, np.cumsum(stays)][at].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(places), pa.py_buffer(codes[stays])])


def word_counts(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """(word, n): how often all texts hold each word of ``letters`` letters or more, from ``least`` times on.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts hold none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(_one_byte_letters(block.column("text")), lower=True, breaks=~IS_LETTER)
            long = np.flatnonzero(words.end - words.start >= letters)
            _, first, n = np.unique(words.hash[long], return_index=True, return_counts=True)
            raw = words.data.tobytes().decode("latin-1")
            found = [raw[a:b] for a, b in zip(words.start[long[first]].tolist(), words.end[long[first]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of (id, word, n) at all its pairs of trie nodes."""
    for block in blocks(batches, "word", 1 << 18):
        sizes = pc.utf8_length(block.column("word")).to_numpy().astype(np.int64)
        codes = np.frombuffer("".join(block.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
        letters = Stretches(mix(codes.astype(np.uint64) + np.uint64(1)))
        end = np.cumsum(sizes)
        first = np.r_[True, codes[1:] != codes[:-1]]
        first[(end - sizes)[sizes > 0]] = True
        for skipped in (0, 1):
            places = sizes + 1 - skipped
            word = np.repeat(np.arange(len(sizes)), places)
            at = np.arange(len(word)) - np.repeat(np.cumsum(places) - places, places) + (end - sizes)[word]
            role = np.where(first[at], REPLACED_OR_DELETED, REPLACED) if skipped else np.full(len(at), WHOLE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(letters.between((end - sizes)[word], at).view(np.int64)),
                 pa.array(letters.between(at + skipped, end[word]).view(np.int64)),
                 block.column("id").take(pa.array(word)), block.column("n").take(pa.array(word)), pa.array(role.astype(np.int32))],
                names=["prefix", "suffix", "id", "n", "role"])


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): for rows (id, word, n) with a neighbour, how many it has and the most frequent one.

    ``best`` is a struct of ``less`` (minus the neighbour's ``n``) and ``id``; of equal ``n`` the smallest id counts.
    """
    pairs = words.select("id", "word", "n").mapInArrow(_node_pairs, "prefix long, suffix long, id long, n long, role int")
    met = (pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "id", "role")).alias("all"))
           .where(F.size("all") > 1).select("all", F.explode("all").alias("one")))
    one = F.col("one")
    others = F.filter("all", lambda x: (x.id != one.id) & (((x.role > WHOLE) & (one.role > WHOLE)) | (x.role + one.role == REPLACED_OR_DELETED)
                                                            & (x.role != one.role)))
    near = met.select(one.id.alias("id"), others.alias("others")).where(F.size("others") > 0)
    best = F.array_min(F.transform("others", lambda x: F.struct(x.less.alias("less"), x.id.alias("id"))))
    return near.select("id", F.size("others").alias("n_near"), best.alias("best")).groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root): where the chain of forms from each ``id`` ends; every round doubles the steps taken."""
    roots = written(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root")), "spelling-roots")


def spelling_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their frequencies (word, n).

    Words are near if one character inserted, deleted or replaced makes one the other; ``n_near``
    counts those. A word's ``form`` is its most frequent near word (of several, the first in code
    point order), if that occurs at least ``times`` as often, and ``root`` is where following the
    forms ends, the word itself without any. Rows without a word or ``n`` are left out; an empty
    table gives an empty one. ``times`` must be above 1, so that chains end.
    """
    # Numbered in code point order, so that the smallest id is the first word.
    words = written(counts.where("word is not null and n is not null").orderBy("word")
                    .select(F.monotonically_increasing_id().alias("id"), "word", F.col("n").cast("long").alias("n")), "spelling-words")
    near = (words.join(near_words(words), "id", "left")
            .select("id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                    F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.id")).alias("form"), (-F.col("best.less")).alias("form_n")))
    near = written(near.withColumn("form_n", F.when(F.col("form").isNotNull(), F.col("form_n"))), "spelling-forms")
    roots = _roots(near.where("form is not null"))
    named = near.join(words.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form", "left")
    ends = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return named.join(ends, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
