"""Quality rules learned as a decision list over word statistics of each text.

Rules that recognise poor texts are learned one after another. Each starts empty and grows by the
threshold that separates the remaining poor texts best; it is then pruned on other rows, and the
texts that it covers are taken out before the next one is learned. The list becomes one conditional
Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.text_blocks import IS_NEWLINE, IS_SPACE, Words, blocks, mix

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_same_words"]

#: What a rule may test: a name and its value for each text, as Spark SQL over the counts.
MEASURES = {
    "words": "n_words",
    "characters per word": "word_chars / n_words",
    "symbols per word": "n_symbols / n_words",
    "share of repeated lines": "n_dup_lines / n_lines",
    "share of words in repeated windows": "n_repeat_words / n_words",
    "share of capitals": "n_capitals / word_chars",
    "exclamation and question marks per word": "n_marks / n_words",
    "share of words said twice in a row": "n_same_words / n_words",
}

#: A condition is (measure, whether the value must be at least the threshold, threshold).
Rule = list[tuple[str, bool, float]]


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts) of each whole text; a null or blank text has only zeros.

    ``word_chars``: code points in words. ``n_symbols``: characters of #*$%&|<>. ``n_dup_lines``:
    lines with a word that equal an earlier line. ``n_repeat_words``: words in five-word windows that
    the text has at least twice. ``n_lines``: lines with a word. ``n_same_words``: words equal to the
    one before.
    """
    symbols, marks, capitals = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", b"!?", bytes(range(65, 91))))

    def repeats(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which entries equal another one of their text, and which of them are not the first."""
        _, first, group, n = np.unique(mix(h + mix(doc.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
        return n[group] > 1, first[group] != np.arange(len(h))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, rows = Words(block.column("text")), block.num_rows
            lines = Words(block.column("text"), breaks=IS_NEWLINE)
            solid = np.r_[0, np.cumsum(~IS_SPACE[words.data])]
            worded = solid[lines.end] > solid[lines.start]
            _, again = repeats(lines.doc[worded], lines.hash[worded])
            at, h = words.windows(5)
            twice, _ = repeats(words.doc[at], h)
            n = len(words.hash)
            covered = np.cumsum(np.bincount(at[twice], minlength=n + 1) - np.bincount(at[twice] + 5, minlength=n + 1))[:n] > 0
            same = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])

            def per_text(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(flags)][words.at])

            def owners(doc: np.ndarray) -> np.ndarray:
                return np.bincount(doc, minlength=rows)

            values = [words.n, per_text(((words.data & 0xC0) != 0x80) & ~IS_SPACE[words.data]), per_text(symbols[words.data]),
                      owners(lines.doc[worded][again]), owners(words.doc[covered]), owners(lines.doc[worded]),
                      per_text(capitals[words.data]), per_text(marks[words.data]), owners(words.doc[1:][same])]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in values)],
                                             names=["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def learn_rules(statistics: DataFrame, labels: DataFrame, sample_rows: int = 20000, precision: float = 0.9,
                most_rules: int = 20) -> list[Rule]:
    """Rules for texts with ``labels.quality`` 0, each right for at least ``precision`` of what it covers.

    Learns from about ``sample_rows`` labelled rows with words. Without poor texts the list is empty.
    """
    labelled = (statistics.where("n_words > 0")
                .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"))
    share = sample_rows / max(labelled.count(), 1)
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
            .select("doc_id", "quality", *(F.expr(sql).cast("double").alias(str(i)) for i, sql in enumerate(MEASURES.values())))
            .orderBy("doc_id", "quality").toPandas())
    values, poor = rows.iloc[:, 2:].to_numpy(float), rows["quality"].to_numpy() == 0
    grow = np.random.default_rng(3).random(len(rows)) < 2 / 3
    rules, left = [], np.ones(len(rows), bool)
    while len(rules) < most_rules and (left & grow & poor).any():
        rule = _grown(values[left & grow], poor[left & grow])
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, values[left & ~grow], poor[left & ~grow]), default=[])
        hit = _covers(rule, values) & left
        unseen = hit & ~grow
        if not rule or not (unseen & poor).any() or any((h & poor).sum() < precision * h.sum() for h in (hit, unseen)):
            break
        rules.append(rule)
        left &= ~hit
    names = list(MEASURES)
    return [[(names[m], above, t) for m, above, t in rule] for rule in rules]


def _covers(rule: list[tuple[int, bool, float]], values: np.ndarray) -> np.ndarray:
    hit = np.ones(len(values), bool)
    for m, above, t in rule:
        hit &= values[:, m] >= t if above else values[:, m] < t
    return hit


def _worth(rule: list[tuple[int, bool, float]], values: np.ndarray, poor: np.ndarray) -> float:
    hit = _covers(rule, values)
    return ((hit & poor).sum() - (hit & ~poor).sum()) / max(hit.sum(), 1)


def _grown(values: np.ndarray, poor: np.ndarray) -> list[tuple[int, bool, float]]:
    """Conditions added one by one, each with the largest gain of information over the poor texts it keeps."""
    rule, hit = [], np.ones(len(values), bool)
    while (hit & ~poor).any() and len(rule) < 4:
        best, p, n = (0.0, None), (hit & poor).sum(), hit.sum()
        for m in range(values.shape[1]):
            order = np.argsort(values[hit, m], kind="stable")
            v, bad = values[hit, m][order], np.r_[0, np.cumsum(poor[hit][order])]
            cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
            for above, kept, size in ((True, p - bad[cuts], n - cuts), (False, bad[cuts], cuts)):
                gain = np.where(kept > 0, kept * (np.log2(np.maximum(kept, 1) / size) - np.log2(p / n)), 0.0)
                if len(cuts) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (float(gain[i]), (m, above, float((v[cuts[i]] + v[cuts[i] - 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= _covers(rule[-1:], values)
    return rule


def condition(rule: Rule) -> Column:
    """The rule as a Spark expression over the counts, false for a text without words."""
    out = F.col("n_words") > 0
    for name, above, threshold in rule:
        value = F.expr(f"try_divide({MEASURES[name].replace(' / ', ', ')})" if " / " in MEASURES[name] else MEASURES[name])
        out = out & F.coalesce(value >= threshold if above else value < threshold, F.lit(False))
    return out


def verdicts(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``rule``, the number of the first rule that covers the text, and ``passed``.

    A text that no rule covers has a null ``rule`` and has passed.
    """
    first = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        first = F.when(condition(rule), i).otherwise(first)
    return statistics.withColumn("rule", first).withColumn("passed", F.col("rule").isNull())
