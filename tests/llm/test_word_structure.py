"""Runs of repeated words, phrase fingerprints and near words on small rows, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm.periodic_runs import find_runs, periodic_runs
from transitlens.llm.phrase_fingerprints import fingerprinted, likeness, phrases
from transitlens.llm.spelling_variants import spelling_variants, word_counts
from transitlens.llm.text_blocks import mix

TEXTS = {1: "a b " * 9 + "c", 2: "a b " * 9 + "c", 3: None, 4: "", 5: " \n", 6: "x" * 40, 7: "no run here", 8: "w\n" * 30000, 9: "é ß 🙂 " * 5}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "runs", 1.5) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[1], "x", None)], "doc_id long, text string, runs string, n_words double")


def all_runs(w, least):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(1)
    for k in range(600):
        n = int(rng.integers(0, 70))
        w = rng.integers(0, int(rng.integers(1, 4)), n)
        if k % 3 == 0 and n:
            w = np.resize(rng.integers(0, 3, int(rng.integers(1, 20))), n)
            w[rng.integers(0, n)] = 9
        least = int(rng.choice([2, 4, 12]))
        found = find_runs(mix(w.astype(np.uint64) + np.uint64(1)), n, least)
        assert list(zip(*(x.tolist() for x in found))) == all_runs(w.tolist(), least)


def test_runs_of_odd_texts(docs):
    rows = periodic_runs(docs).collect()
    assert len(rows) == 11 and rows[0].asDict().keys() == {"doc_id", "text", "n_words", "runs", "collapsed"}
    for r in rows:
        w = (r.text or "").split(" ") if r.doc_id != 8 else []
        if r.doc_id == 8:
            assert [tuple(x) for x in r.runs] == [(0, 30000, 1)] and r.collapsed == "w"
            continue
        w = [x for x in w if x.strip()]
        assert r.n_words == len(w)
        assert [(x.start, x.start + x.length, x.period) for x in r.runs] == all_runs(w, 12)
    assert next(r for r in rows if r.doc_id == 1).collapsed == "a b c"
    assert next(r for r in rows if r.doc_id == 9).collapsed == "é ß 🙂"


def test_fingerprints(spark, docs):
    assert phrases(b"aababcabcd") == {b"a", b"ab", b"abc", b"abcd"}
    rows = fingerprinted(docs.withColumn("fingerprint", F.lit(0))).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == 11 and prints[1] == prints[2] == prints[None]
    assert prints[3] == prints[4] == "" and all(len(p) == 256 for i, p in prints.items() if i not in (3, 4))
    assert fingerprinted(docs.limit(0)).collect() == []


def test_likeness_follows_the_shared_phrases(spark):
    rng = np.random.default_rng(2)

    def made_up(n):
        return "".join(rng.choice(list("abcdefgh "), n))

    base = made_up(6000)
    pairs = [(base, base[:k] + made_up(6000 - k)) for k in (6000, 4000, 2000, 0)] + [("", base), ("", ""), ("a", "b"), ("a", "a")]
    both = fingerprinted(fingerprinted(spark.createDataFrame(pairs, "a string, b string").coalesce(1), "a", "x"), "b", "y")
    got = [r[0] for r in both.select(likeness(F.col("x"), F.col("y"))).collect()]
    for value, (a, b) in zip(got[:4], pairs):
        a, b = phrases(a.encode()), phrases(b.encode())
        assert abs(value - len(a & b) / len(a | b)) < 0.12
    assert got[0] == 1 and got[0] > got[1] > got[2] > got[3] and got[4:] == [0, 1, got[6], 1] and got[6] < 0.1


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Élan élan ABCDE abcde", "abcde_abcdé×1naïve", None, "", "日本abcdeÀ€naïve naïve"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in word_counts(docs, letters=5, least=1).collect()}
    assert got == {"abcde": 3, "abcdé×": 1, "naïve": 3, "abcdeÀ": 1}
    assert {r.word for r in word_counts(docs).collect()} == {"abcde", "naïve"}
    assert word_counts(docs.limit(0)).collect() == []


def test_near_words(spark):
    counts = {"aaaaa": 2, "aaaa": 4, "aaaaaa": 2, "aaaab": 4, "baaaa": 1, "aaa": 8, "zz": 16, "": 5, "z": 5, "🙂z": 9, "w" * 3000: 3, "w" * 3001: 7}
    rows = spelling_variants(spark.createDataFrame([*counts.items(), (None, 5), ("q", None)], "word string, n int")).collect()
    got = {r.word: r for r in rows}
    letters = set("".join(counts))

    def near(w):
        if len(w) > 99:
            return {x for x in counts if len(x) > 99} - {w}
        out = {w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        return out & counts.keys() - {w}

    assert got.keys() == counts.keys() and len(rows) == len(counts)
    for w, r in got.items():
        best = min(near(w), key=lambda x: (-counts[x], x), default=None)
        form = best if best is not None and counts[best] >= 2 * counts[w] else None
        assert (r.n_near, r.form, r.form_n) == (len(near(w)), form, counts.get(form))
        while form is not None and got[form].form is not None:
            form = got[form].form
        assert r.root == (w if form is None else form)
    assert got["aaaaa"].root == "aaa"
    assert spelling_variants(spark.createDataFrame([], "word string, n int")).collect() == []
