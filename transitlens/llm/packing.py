"""Packing tokenized documents into as few sequences of a fixed length as possible.

Pieces are dealt over partitions of bounded size, and each partition is packed by best-fit
decreasing. Dual feasible functions give a number of sequences that no packing of the partition can
go below. A partition that reaches it is certified, and offers only its least filled sequence for
exchange; one with a gap offers all that are not full. What is offered is dealt anew and packed
again for as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.subword_ids import gather, subword_ids
from transitlens.llm.text_blocks import SMALL_BLOCK_BYTES, blocks, release_memory
from transitlens.llm.work_tables import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the documents' tokens, cut where longer than ``capacity``.

    Each document ends with ``end_id``, so one with a null or empty text is a single token.
    ``with_ids`` adds the token ids themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_ids(tokenizer_path)
        for block in blocks(batches, size=SMALL_BLOCK_BYTES):
            ids, per_word, words = encoder.encode(block.column("text"))
            before = np.r_[0, np.cumsum(per_word)][words.first]
            total = np.diff(before) + 1
            tokens = np.full(int(total.sum()), end_id, np.uint32)
            stays = np.ones(len(tokens), bool)
            stays[np.cumsum(total) - 1] = False
            tokens[stays] = ids
            cuts = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), cuts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = piece * capacity
            length = np.minimum(total[doc] - start, capacity)
            at = (np.cumsum(total) - total)[doc] + start
            crc = [zlib.crc32(tokens[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = {"doc_id": block.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                       "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.r_[0, np.cumsum(length)].astype(np.int32),
                                                          gather(tokens, at, length).astype(np.int32))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    For each limit e up to half the capacity, pieces longer than ``capacity - e`` count as full
    sequences, pieces shorter than e as nothing and others by their length.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    e = np.arange(capacity // 2 + 1)
    upper = capacity - e + 1
    full = (number[-1] - number[upper]) * capacity + total[upper] - total[e]
    return int(-(-full.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, given longest first, and the free room of each sequence."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = s, capacity - room
        free[s] = room - n
        if free[s]:
            by_room[free[s]].append(s)
            rooms |= 1 << free[s]
    return sequence, offset, np.array(free, np.int64)


def packed_sequences(pieces: DataFrame, capacity: int, part_rows: int = 20000, most_rounds: int = 4) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths must be from 1 to ``capacity``.

    Every row is placed once, repeated rows too. A partition gets about ``part_rows`` pieces.
    Input columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "part", "offered")
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, offered boolean"

    def dealt(rows: DataFrame, turn: int) -> tuple[DataFrame, int]:
        parts = max(1, -(-rows.count() // part_rows))

        def run(table: pa.Table) -> pa.Table:
            part = table.column("part")[0].as_py()
            table = table.select(names).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            lengths = table.column("length").to_numpy()
            sequence, offset, free = best_fit(lengths, capacity)
            if len(free) > fewest_sequences(lengths, capacity):
                offered = free > 0
            else:
                offered = (np.arange(len(free)) == free.argmax()) & (free > 0)
            return (table.append_column("sequence_id", pa.array(sequence + (turn << 58 | part << 32)))
                    .append_column("offset", pa.array(offset)).append_column("offered", pa.array(offered[sequence])))

        spread = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)).alias("part")
        return written(rows.select(*names, spread).groupBy("part").applyInArrow(run, schema), "sequences"), parts

    current, parts = dealt(pieces, 0)
    settled = []
    for turn in range(1, most_rounds + 1):
        offered = current.where("offered")
        if parts == 1:
            break
        again, parts = dealt(offered, turn)
        if again.select("sequence_id").distinct().count() >= offered.select("sequence_id").distinct().count():
            break
        settled.append(current.where("not offered"))
        current = again
    for other in settled:
        current = current.unionAll(other)
    return current.drop("offered")
