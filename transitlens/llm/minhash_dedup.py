"""Near-duplicate documents by MinHash, with table keys combined from two smaller collections.

Each document gets two collections of short minhash groups. A table key joins one group of the
first with one of the second, so ``groups * groups`` tables need only ``2 * groups`` groups of
minhashes. Documents that meet in a table are compared on their full shingle sets, and links
that hold are followed to connected components.

A first pass compares each document with the leading ones of its keys, which joins large groups of
copies at little cost. A second pass compares all pairs that share a key and are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import packed
from transitlens.llm.components import component_ids
from transitlens.llm.subword_ids import gather
from transitlens.llm.text_blocks import U64, Words, blocks, mix, per_text
from transitlens.llm.work_tables import written

#: With 10 groups of 2 minhashes on each side, two documents of similarity 0.75 miss each other in
#: all 100 tables once in about 2,000 pairs, at 0.8 once in 40,000.
GROUPS, GROUP_HASHES = 10, 2

#: Documents of one key that are compared in one go; more are dealt over several tasks.
TILE = 1000
#: Rows of several small keys that one call compares.
CALL_ROWS = 4000

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, groups binary"


def profiles(docs: DataFrame, words: int, groups: int, group_hashes: int) -> DataFrame:
    """For each document its number of shingles, 128 bits that name its set, and its minhash groups."""
    factors = np.random.default_rng(11).integers(1, 2**63, 2 * groups * group_hashes, dtype=np.uint64) * U64(2) + U64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            doc, shingle = Words(block.column("text"), lower=True).shingle_sets(words)
            n = np.bincount(doc, minlength=block.num_rows)
            least = [per_text(np.minimum, shingle * f, n, 0) for f in factors]
            keys = np.zeros((block.num_rows, 2 * groups), np.uint32)
            for g in range(2 * groups):
                value = np.full(block.num_rows, g, np.uint64)
                for h in least[g * group_hashes:(g + 1) * group_hashes]:
                    value = mix(value + h)
                keys[:, g] = value >> U64(32)
            names = [per_text(np.add, mix(shingle + U64(salt)), n, 0).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n), *map(pa.array, names),
                 packed.binary_rows(keys.reshape(-1), np.arange(len(n) + 1) * 2 * groups)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PROFILE)


def few_pairs(key: np.ndarray, tie: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs to compare first among documents with equal keys, at most one for each record.

    Records that also agree in ``tie`` are paired with the smallest document among them; these
    smallest ones are paired with the smallest document of the key. So a key that very many
    documents share gives as many pairs as it has documents, and the most similar ones meet.
    Returns the pairs and the positions of the smallest documents of each (key, tie).
    """
    order = np.lexsort((doc, tie, key))
    key, tie, doc = key[order], tie[order], doc[order]
    new_key = np.r_[True, key[1:] != key[:-1]][:len(key)]
    new_tie = new_key | np.r_[True, tie[1:] != tie[:-1]][:len(key)]
    leads = np.flatnonzero(new_tie)
    lead_of = doc[leads][np.cumsum(new_tie) - 1]
    key_starts = np.flatnonzero(new_key[leads])
    lowest = np.minimum.reduceat(doc[leads], key_starts) if len(leads) else doc
    lowest_of = np.repeat(lowest, np.diff(np.r_[key_starts, len(leads)]))
    a, b = np.r_[lead_of, lowest_of], np.r_[doc, doc[leads]]
    apart = a != b
    pairs = np.unique(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]], 1), axis=0)
    return pairs[:, 0], pairs[:, 1], order[leads]


def candidate_pairs(reps: DataFrame, groups: int) -> DataFrame:
    """(a, b): pairs of documents that share a table key, a < b."""
    buckets = packed.bucket_count(reps.sparkSession)
    first, second = (x.reshape(-1) for x in np.meshgrid(np.arange(groups), np.arange(groups), indexing="ij"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                own = packed.unpack(part, groups=np.uint32)[0].reshape(-1, 2 * groups).astype(np.uint64)
                doc = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), groups * groups)
                key = mix((own[:, first] << U64(32) | own[:, groups + second]) + (first * groups + second).astype(np.uint64))
                tie = own[:, (first + 1) % groups].astype(np.uint32)
                key, tie = key.reshape(-1), tie.reshape(-1)
                a, b, leads = few_pairs(key, tie, doc)
                for kind, rows in ((0, packed.pack(key[leads], buckets, tie=tie[leads], doc=doc[leads])),
                                   (1, packed.pack(mix(a.astype(np.uint64)), buckets, tie=a, doc=b))):
                    yield rows.append_column("kind", pa.array(np.full(rows.num_rows, kind, np.int32)))

    def meet(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        key, tie, doc = packed.unpack(table.filter(pa.array(kind == 0)), key=np.uint64, tie=np.uint32, doc=np.int64)
        known = packed.unpack(table.filter(pa.array(kind == 1)), tie=np.int64, doc=np.int64)
        a, b, _ = few_pairs(key, tie, doc)
        return pa.table({"a": np.r_[a, known[0]], "b": np.r_[b, known[1]]})

    rows = reps.mapInArrow(spread, "bucket int, key binary, tie binary, doc binary, kind int")
    return packed.by_bucket(rows, meet, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sides = [Words(block.column(c), lower=True).shingle_sets(words) for c in ("text", "other")]
            own = [mix(h + mix(doc.astype(np.uint64))) for doc, h in sides]
            both = np.bincount(sides[0][0][np.isin(own[0], own[1])], minlength=block.num_rows)
            union = sum(np.bincount(doc, minlength=block.num_rows) for doc, _ in sides) - both
            yield block.select(["a", "b"]).filter(pa.array((100 * both >= percent * union) & (union > 0)))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    left = pairs.join(texts, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("other"))
    return left.join(texts, F.col("b") == F.col("id")).select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def open_pairs(table: pa.Table, groups: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all pairs to compare within each job; those with equal ``a`` follow each other.

    They share a table key, lie in different components and are near enough in size to be linked.
    A pair belongs to the job of the first minhash group that it shares, so it is compared once.
    """
    job, key, side, component, n = (table.column(c).to_numpy() for c in ("job", "key", "side", "component", "n_shingles"))
    own = packed.unpack(table, groups=np.uint32)[0].reshape(-1, 2 * groups)
    order = np.argsort(job, kind="stable")
    later = np.searchsorted(job[order], job[order], "right") - np.arange(len(order)) - 1
    before = np.r_[0, np.cumsum(later)]
    found, first = [], 0
    while first < len(order):
        last = max(first + 1, int(np.searchsorted(before, before[first] + 500_000, "right")) - 1)
        a = np.repeat(np.arange(first, last), later[first:last])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[first])
        a, b = order[a], order[b]
        some = (component[a] != component[b]) & ((side[a] != side[b]) | (side[a] < 0))
        some &= 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
        a, b = a[some], b[some]
        same = own[a] == own[b]
        some = same[:, :groups].any(1) & same[:, groups:].any(1) & (same[:, :groups].argmax(1) == key[a] >> 32)
        found.append((a[some], b[some]))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found))


def common_shingles(texts: pa.ChunkedArray, words: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of texts the number of shingles in both, and in either."""
    sizes, shingles = [], []
    for block in blocks(pa.table({"text": texts}).to_batches()):
        doc, h = Words(block.column("text"), lower=True).shingle_sets(words)
        sizes.append(np.bincount(doc, minlength=block.num_rows))
        shingles.append(h)
    n = np.concatenate(sizes)
    names, shingle = np.unique(np.concatenate(shingles), return_inverse=True)
    start, marked, both = np.cumsum(n) - n, np.zeros(len(names), np.int32), np.zeros(len(a), np.int64)
    begins = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    for first, last in zip(begins.tolist(), [*begins[1:].tolist(), len(a)]):
        own, others = shingle[start[a[first]]:start[a[first]] + n[a[first]]], b[first:last]
        marked[own] = 1
        both[first:last] = per_text(np.add, marked[gather(shingle, start[others], n[others])], n[others], 0)
        marked[own] = 0
    return both, n[a] + n[b] - both


def missing_links(reps: DataFrame, docs: DataFrame, words: int, percent: int, groups: int) -> DataFrame:
    """(a, b): components of ``reps`` (doc_id, n_shingles, groups, component) that a pair of documents links.

    Every pair that shares a table key and lies in two components is compared. Of each key the
    largest component is set apart, since its own pairs need no comparison; the rest meets all.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = packed.unpack(batch, groups=np.uint32)[0].reshape(-1, 2 * groups)[:, :groups].astype(np.int64)
            rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), groups)))
            yield rows.append_column("key", pa.array((own | np.arange(groups) << 32).reshape(-1)))

    def in_open_pairs(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.unique(np.concatenate(open_pairs(table, groups, percent)))))

    def links(table: pa.Table) -> pa.Table:
        a, b = open_pairs(table, groups, percent)
        if len(a):
            both, either = common_shingles(table.column("text"), words, a, b)
            a, b = (x[100 * both >= percent * either] for x in (a, b))
        component = table.column("component").to_numpy()
        pairs = np.unique(np.stack([component[a], component[b]], 1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    row = "doc_id long, n_shingles long, groups binary, component long, key long"
    keyed = reps.select("doc_id", "n_shingles", "groups", "component").mapInArrow(spread, row)
    mixed = (keyed.groupBy("key", "component").count().groupBy("key")
             .agg(F.sum("count").alias("total"), F.max(F.struct("count", "component")).alias("most"))
             .where("total > most.count")
             .select("key", F.col("most.component").alias("largest"), (F.col("total") <= TILE).alias("small"),
                     F.ceil((F.col("total") - F.col("most.count")) / TILE).alias("rest"),
                     F.ceil(F.col("most.count") / TILE).alias("most")))
    apart = F.col("component") == F.col("largest")
    tile = F.when(F.col("small"), 0).when(apart, F.col("rest") + F.pmod(F.xxhash64("doc_id"), "most")).otherwise(F.pmod(F.xxhash64("doc_id"), "rest"))
    met = F.when(F.col("small"), 1).when(apart, F.col("rest")).otherwise(F.col("rest") + F.col("most"))
    jobs = written(keyed.join(mixed, "key").withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
                   .select(*keyed.columns, F.when(F.col("tile") == F.col("other"), -1).otherwise(F.col("tile")).cast("long").alias("side"),
                           F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("job")), "shared-keys")
    calls = F.pmod("job", F.lit(-(-jobs.count() // CALL_ROWS) or 1))
    asked = written(jobs.groupBy(calls).applyInArrow(in_open_pairs, row + ", side long, job long"), "open-pairs")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return asked.join(texts, "doc_id").groupBy(calls).applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, groups: int = GROUPS,
                    group_hashes: int = GROUP_HASHES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of lower-cased (A to Z) ``words``-word shingles share at
    least ``percent`` of their union; a component's smallest id is kept. Documents with equal sets
    are one class and are compared once. A null, empty or blank text has no shingle and links with
    nothing; a row without an id also stays, with a null component. Rows that repeat an id count
    as one document and get the same answer.
    """
    every = written(profiles(docs, words, groups, group_hashes), "shingle-profiles")
    same_set = ["n_shingles", "set_a", "set_b"]
    reps = written(every.where("doc_id is not null and n_shingles > 0").groupBy(*same_set)
                   .agg(F.min(F.struct("doc_id", "groups")).alias("rep")).select(*same_set, "rep.*"), "shingle-sets")
    pairs = candidate_pairs(reps.select("doc_id", "groups"), groups)
    linked = component_ids(confirmed(pairs, docs, words, percent))
    joined = written(reps.join(linked, F.col("doc_id") == F.col("node"), "left")
                     .select(*reps.columns, F.coalesce("component", "doc_id").alias("component")), "first-components")
    merged = component_ids(missing_links(joined, docs, words, percent, groups)).withColumnRenamed("component", "lowest")
    classes = (joined.join(merged, F.col("component") == F.col("node"), "left")
               .select(*same_set, F.coalesce("lowest", "component").alias("component_id")))
    return (every.drop("groups").join(classes, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
