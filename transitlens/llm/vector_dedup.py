"""Near-equal vectors of one label, found by searching a pruned neighbour graph.

Vectors are dealt to the shards of their nearest pivots, more than one where these are about as near.
In every shard a flat graph is built: each vector keeps those close neighbours that no kept
neighbour stands in for. A vector's neighbour lists from all its shards are united. A search walks
from the most central vectors towards the query and then expands in all directions while it stays
in range. Links are confirmed in double precision, and every walk is followed by an exact look
through the shard, since among scattered vectors walks can end early. A brute-force audit measures
how many links were found; if too few, the shards overlap more and the search runs again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import packed
from transitlens.llm.components import component_ids
from transitlens.llm.work_tables import written

#: Vectors for each pivot, pivots at most (a few MB to broadcast), vectors that one task searches
#: together, and queries that it answers at a time.
PIVOT_ROWS, MOST_PIVOTS, SHARD_ROWS, QUERIES = 1000, 8192, 2000, 64
#: Pairs whose vectors are looked up together.
PAIRS = 65536
NEIGHBOURS, WAYS_BACK, ENTRIES, SLACK = 16, 4, 8, 0.06
#: How much less similar than the nearest a further pivot may be. Past 4 * sqrt(2 - 2 * cosine) / 2 no link can be lost.
OVERLAP = 0.12


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit): vectors scaled to length 1; null where one cannot be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, lists = [], batch.column("embedding")
            # Missing numbers become NaN, and missing vectors are taken as empty.
            numbers, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for known, start, end in zip(lists.is_valid().to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                x = numbers[start:end] if known else numbers[:0]
                size = np.abs(x).max(initial=0)
                x = x / size if np.isfinite(size) and size > 0 else None
                units.append(None if x is None else (x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())],
                                             names=["vec_id", "label", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, label string, unit binary")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def pruned_graph(x: np.ndarray, degree: int = NEIGHBOURS, alpha: float = 1.2) -> np.ndarray:
    """(vectors, degree) positions of each vector's neighbours, -1 where it has fewer.

    From the nearest on, a neighbour is kept unless one kept before is ``alpha`` times nearer to it
    than the vector itself. Free places go to the nearest ones left out.
    """
    n = len(x)
    x = x.astype(np.float32)
    similar = x @ x.T
    np.fill_diagonal(similar, -2)
    most = min(2 * degree, n - 1)
    near = np.argpartition(similar, n - most - 1, axis=1)[:, n - most:]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, 1), axis=1, kind="stable"), 1)
    # Of unit vectors, 1 - cosine is half the squared distance.
    own = 1 - np.take_along_axis(similar, near, 1)
    hidden = np.zeros(near.shape, bool)
    for k in range(near.shape[1] - 1):
        others = near[:, k + 1:]
        hidden[:, k + 1:] |= ~hidden[:, k, None] & (alpha ** 2 * (1 - similar[near[:, k, None], others]) <= own[:, k + 1:])
    order = np.argsort(hidden, axis=1, kind="stable")[:, :degree]
    out = np.full((n, degree), -1)
    out[:, :order.shape[1]] = np.take_along_axis(near, order, 1)
    return out


def _neighbours(near: np.ndarray, bounds: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``nodes``, neighbour) for every neighbour of some nodes."""
    counts = bounds[nodes + 1] - bounds[nodes]
    of = np.repeat(np.arange(len(nodes)), counts)
    return of, near[np.arange(len(of)) + np.repeat(bounds[nodes] - np.cumsum(counts) + counts, counts)]


def _cosines(queries: np.ndarray, x: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The cosine of each pair (query, vector), for some of them at a time."""
    return np.concatenate([np.einsum("pd,pd->p", queries[q[i:i + PAIRS]], x[v[i:i + PAIRS]]) for i in range(0, len(q), PAIRS)] or [np.zeros(0)])


def range_search(x: np.ndarray, near: np.ndarray, bounds: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``least``.

    ``near[bounds[i]:bounds[i + 1]]`` are the positions of vector i's neighbours. Some vectors have many times
    more of them than most, so lists are not padded to one length. ``own`` is a query's own position in the
    graph, from which it also starts, or -1.
    """
    centre = x.mean(0)
    entries = np.unique(np.r_[np.argmax(x @ centre), np.argsort(x @ centre)[::max(1, len(x) // ENTRIES)]])
    sims = queries @ x[entries].T
    at, best = entries[sims.argmax(1)], sims.max(1)
    moving = np.arange(len(queries))
    while len(moving):
        of, v = _neighbours(near, bounds, at[moving])
        cosine = _cosines(queries, x, moving[of], v)
        order = np.lexsort((cosine, of))
        nearest = order[np.diff(of, append=-1) != 0]
        nearest = nearest[cosine[nearest] > best[moving[of[nearest]]]]
        moving = moving[of[nearest]]
        at[moving], best[moving] = v[nearest], cosine[nearest]
    seen = np.zeros((len(queries), len(x)), bool)
    q, v = np.r_[np.arange(len(queries)), np.flatnonzero(own >= 0)], np.r_[at, own[own >= 0]]
    found = []
    while len(q):
        new = np.zeros_like(seen)
        new[q, v] = True
        new &= ~seen
        seen |= new
        q, v = np.nonzero(new)
        cosine = _cosines(queries, x, q, v)
        hit, close = cosine >= least, cosine >= least - SLACK
        found.append((q[hit], v[hit]))
        of, v = _neighbours(near, bounds, v[close])
        q = q[close][of]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (own[:0], own[:0])


def _completed(found: tuple[np.ndarray, np.ndarray], queries: np.ndarray, x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The found pairs (query, vector) and all others in range."""
    q, v = np.nonzero(queries @ x.T >= least)
    pairs = np.unique(np.r_[found[0] * len(x) + found[1], q * len(x) + v])
    return pairs // len(x), pairs % len(x)


def _smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            return root


def _found_links(classes: DataFrame, least: float, overlap: float) -> DataFrame:
    """(id, links, root): for each distinct vector the number of others in range, by shard."""
    total = classes.count()
    share = min(1 / PIVOT_ROWS, MOST_PIVOTS / max(total, 1))
    picked = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("id").select("label", "unit").collect()
    by_label: dict[tuple[str, int], list[np.ndarray]] = {}
    for label, unit in picked:
        by_label.setdefault((label, len(unit)), []).append(np.frombuffer(unit, np.float64))
    pivots = {k: np.stack(v) for k, v in by_label.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pivot, home = [], [], []
            for i, (label, unit) in enumerate(zip(batch.column("label").to_pylist(), batch.column("unit").to_pylist())):
                near = pivots.get((label, len(unit)), np.zeros((1, len(unit) // 8))) @ np.frombuffer(unit, np.float64)
                chosen = np.flatnonzero(near >= near.max() - overlap)
                rows += [i] * len(chosen)
                pivot += chosen.tolist()
                home += (chosen == near.argmax()).tolist()
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(pivot, pa.int32()), pa.array(home, pa.bool_())],
                                             names=[*batch.schema.names, "pivot", "home"])

    shard = ["label", "size", "pivot"]
    placed = written(classes.select("id", "n", "label", "unit", F.octet_length("unit").alias("size"))
                     .mapInArrow(place, "id long, n long, label string, unit binary, size int, pivot int, home boolean"), "shards")
    blocks = placed.groupBy(*shard).count().select(*shard, F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("blocks"))
    placed = placed.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        graph = pruned_graph(_matrix(table.column("unit")))
        a, rank = np.nonzero(graph >= 0)
        b = graph[a, rank]
        # The nearest neighbours also lead back, so no vector is without a way from its surroundings.
        back = rank < WAYS_BACK
        # Of two that are near to each other, a way back is often there already.
        a, b = np.divmod(np.unique(np.r_[a * len(ids) + b, (b * len(ids) + a)[back]]), len(ids))
        owners, near = packed.lists_by(a, ids[b])
        return pa.table({"id": ids[owners], "near": near})

    lists = (placed.groupBy(*shard, "block").applyInArrow(build, "id long, near binary")
             .groupBy("id").agg(F.collect_list("near").alias("near")))

    def search(table: pa.Table) -> pa.Table:
        ids, n, home = (table.column(c).to_numpy() for c in ("id", "n", "home"))
        x, other, block = _matrix(table.column("unit")), table.column("other").to_numpy(), table.column("block").to_numpy()
        alone = other[0] == block[0] if len(set(zip(other.tolist(), block.tolist()))) == 1 else False
        nodes = np.flatnonzero(block >= other)
        asked = np.flatnonzero(home) if alone else np.flatnonzero(block < other)
        order = nodes[np.argsort(ids[nodes])]
        lists = [np.frombuffer(b"".join(v), np.int64) for v in table.column("near").take(pa.array(order)).to_pylist()]
        flat = np.concatenate([*lists, ids[:0]])
        at = np.minimum(np.searchsorted(ids[order], flat), max(len(order) - 1, 0))
        here = ids[order][at] == flat
        owner = np.repeat(np.arange(len(order)), np.array([len(v) for v in lists], np.int64))
        # Lists from several shards repeat neighbours.
        owner, near = np.divmod(np.unique(owner[here] * len(order) + at[here]), max(len(order), 1))
        bounds = np.searchsorted(owner, np.arange(len(order) + 1))
        own = np.searchsorted(ids[order], ids[asked]) if alone else np.full(len(asked), -1)
        # Few queries at a time, as each can have all vectors of the shard in range.
        steps = range(0, len(asked) if len(order) else 0, QUERIES)
        rows = x[order]
        found = [_completed(range_search(rows, near, bounds, x[asked[i:i + QUERIES]], own[i:i + QUERIES], least), x[asked[i:i + QUERIES]], rows, least)
                 for i in steps]
        q, v = (np.concatenate([asked[:0], *side]) for side in ([f[0] + i for f, i in zip(found, steps)], [f[1] for f in found]))
        a, b = asked[q], order[v]
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, n[b] * home[a], minlength=len(ids))
        if not alone:
            links += np.bincount(b, n[a] * home[b], minlength=len(ids))
        return pa.table({"id": ids, "links": links.astype(np.int64), "root": _smallest_reachable(ids, a, b)})

    # Blocks of one shard meet in pairs: the higher block is the graph, the lower one asks.
    pairs = (placed.join(lists, "id", "left").withColumn("near", F.coalesce("near", F.array().cast("array<binary>"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"upper": F.greatest("block", "other"), "lower": F.least("block", "other")}))
    return written(pairs.groupBy(*shard, "upper", "lower").applyInArrow(search, "id long, links long, root long"), "found-links")


def audited_recall(classes: DataFrame, links: DataFrame, least: float, queries: int = 1024) -> float:
    """The mean share of a vector's links that ``links`` (id, links) holds.

    About ``queries`` vectors are compared with all others; those without any link do not count.
    """
    share = queries / max(classes.count(), 1)
    asked = classes.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) < share * (1 << 30)).select("id", "label", "unit").collect()
    groups: dict[tuple[str, int], list] = {}
    for row in asked:
        groups.setdefault((row["label"], len(row["unit"])), []).append((row["id"], np.frombuffer(row["unit"], np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), map(len, batch.column("unit").to_pylist())))
            ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            for key, some in groups.items():
                rows = np.flatnonzero([k == key for k in keys])
                if len(rows):
                    own = np.array([i for i, _ in some])
                    hit = _matrix(batch.column("unit").take(pa.array(rows))) @ np.stack([u for _, u in some]).T >= least
                    hit &= ids[rows][:, None] != own
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(n[rows] @ hit)], names=["id", "links"])

    true = classes.mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("true"))
    share = F.least(F.coalesce("links", F.lit(0)), "true") / F.col("true")
    recall = true.where(F.col("true") > 0).join(links, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def linked_vectors(vectors: DataFrame, least: float = 0.98, least_recall: float = 0.999) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least ``least``; a component's
    smallest id is kept. Rows with a null label, and vectors that are null, empty, zero or hold a
    null or non-finite number, link with nothing. So do vectors of different length. Equal vectors are
    searched once and count as often as they occur; a row that occurs twice counts once. Rows
    without an id stay, with a null component.
    """
    rows = written(unit_vectors(vectors), "unit-vectors")
    classes = written(rows.dropna().distinct().groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct-vectors")
    overlap = OVERLAP
    while True:
        found = _found_links(classes, least, overlap)
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        recall = audited_recall(classes, links, least)
        logging.getLogger(__name__).info("links found: %.4f of all, with an overlap of %.2f", recall, overlap)
        # Where shards overlap this much, no link can be lost.
        if recall >= least_recall or overlap > 2 * np.sqrt(2 - 2 * least):
            break
        overlap *= 2
    joined = component_ids(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (classes.join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
             .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    out = rows.join(known, ["label", "unit"], "left")
    known_id = F.col("vec_id").isNotNull()
    return (out.select("vec_id", F.when(known_id, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                       F.when(known_id, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
