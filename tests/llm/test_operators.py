"""Each preparation step against a brute-force version on small rows, odd ones included."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from transitlens.llm import minhash_dedup, mixing, packing, quality_rules, subword_embeddings, text_scoring, vector_dedup, warc
from transitlens.llm.components import component_ids
from transitlens.llm.language_id import fit_languages, predicted_languages
from transitlens.llm.minhash_dedup import near_duplicates
from transitlens.llm.queries import tokenizer_path
from transitlens.llm.quality_classifier import fit_quality, quality_scores
from transitlens.llm.substring_dedup import without_repeats
from transitlens.llm.text_blocks import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, extra string"


WIDE = [a + b for a in "bcdfghjklmnpqrstvwxz" for b in "aeiou"]


def made_up_text(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx".split()):
    return " ".join("".join(rng.choice(words, 2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near-copies, a shared passage, nulls, blanks and one long text."""
    rng = np.random.default_rng(1)
    base, passage = made_up_text(rng, 80), made_up_text(rng, 20)
    out = {i: made_up_text(rng, int(rng.integers(1, 120))) for i in range(40)}
    out |= {40: base, 41: base, 42: base.upper(), 43: base + " tail", 44: "\t\n " + base.replace(" ", "  "), 45: None, 46: "", 47: " \n\t",
            48: passage + " x " + out[3], 49: out[4] + "\n" + passage, 50: made_up_text(rng, 4000) + " " + passage, 51: "one", 52: "one", 53: "é ß 🙂"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, "kept") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[40], (None, texts[40], None, None, None)], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_words_match_a_regular_expression(texts):
    values = [t or "" for t in texts.values()]
    words = Words(pa.array(list(texts.values())))
    assert words.n.tolist() == [len(WORD.findall(t)) for t in values]
    flat = [w for t in values for w in WORD.findall(t)]
    assert len(set(zip(flat, words.hash.tolist()))) == len(set(flat)) == len(set(words.hash.tolist()))


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(99, 98), (98, 97), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in component_ids(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {97: 97, 98: 97, 99: 97}
    assert component_ids(edges.where("a < 0")).count() == 0


def test_near_duplicates(docs, texts, spark):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates(empty(spark)).count() == 0


def test_near_copies_within_a_template(spark, monkeypatch):
    """Invented pages of one template: two of them share 0.73 of their shingles, and planted pairs 0.81."""
    rng = np.random.default_rng(5)
    monkeypatch.setattr(minhash_dedup, "TILE", 25)
    template, pages = made_up_text(rng, 342, WIDE), {}
    for i in range(0, 120, 2):
        shared = made_up_text(rng, 20, WIDE)
        for k in (i, i + 1):
            pages[k] = f"{template} {shared if i % 8 == 0 else made_up_text(rng, 20, WIDE)} {made_up_text(rng, 38, WIDE)}"
    rows = near_duplicates(spark.createDataFrame(list(pages.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k - k % 2 if k % 8 < 2 else k for k in pages}


@pytest.mark.parametrize("length", [4, 13, 30])
def test_repeated_passages(docs, texts, spark, length):
    first = {}
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][k:k + length]), i)
    rows = without_repeats(docs.withColumn("n_words", F.lit("clash")), length).collect()
    assert len(rows) == len(texts) + 2 and rows[0].extra == "kept"
    for r in rows:
        if r.doc_id is None:
            assert r.n_removed == 0 and r.text == texts[40]
            continue
        w, gone = split[r.doc_id], set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k:k + length])] < r.doc_id:
                gone.update(range(k, k + length))
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert WORD.findall(r.text or "") == [x for k, x in enumerate(w) if k not in gone]
        assert gone or r.text == texts[r.doc_id]
    assert without_repeats(empty(spark)).count() == 0


def test_statistics_and_rules(docs, spark):
    # Made up for the test: shouted texts are the poor ones.
    rng = np.random.default_rng(2)
    rows = [(i, made_up_text(rng, 30).upper() if i % 4 == 0 else made_up_text(rng, 30)) for i in range(400)]
    stats = quality_rules.text_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(stats, labels)
    assert rules and all(r.passed == (r.doc_id % 4 > 0) for r in quality_rules.verdicts(stats, rules).collect())
    odd = {r.doc_id: r for r in quality_rules.verdicts(quality_rules.text_statistics(docs), rules).collect()}
    assert odd[45].n_words == odd[46].n_words == odd[47].word_chars == 0 and odd[45].passed
    assert odd[53].n_words == 2 and odd[53].word_chars == 4
    one = quality_rules.text_statistics(spark.createDataFrame([(1, "a b c d e\na b c d e\n\n#x a b c d e")], "doc_id long, text string")).first()
    assert (one.n_dup_lines, one.n_repeat_words, one.n_symbols, one.n_lines) == (1, 15, 1, 3)
    assert quality_rules.learn_rules(stats.where("doc_id < 0"), labels) == []


def test_mixture(spark):
    sizes = [(i, s, int(n)) for s, k in (("a", 300), ("b", 50), (None, 90), ("c", 3)) for i, n in enumerate(np.random.default_rng(4).integers(0, 200, k))]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    rows = mixing.mixed(docs, 1.5, (3, 1, 2), 2).collect()
    total, own = sum(n for *_, n in sizes), Counter()
    for _, s, n in sizes:
        own[s] += n
    names, weight, target = ["a", "b", "c", None], {"a": 3, "b": 1, "c": 2, None: 3}, {}
    while True:
        open_ = [s for s in names if s not in target]
        level = (1.5 * total - sum(target.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 2 * own[s]]
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * own[s] for s in over}
    taken = Counter()
    for r in rows:
        assert r.copies <= 2 and r.source_size == own[r.source] and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 400 for s in names)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed(docs.repartition(7), 1.5, (3, 1, 2), 2).collect()))
    assert mixing.mixed(docs.where("size < 0"), 1.5, (3, 1, 2), 2).count() == 0


def test_packing_round_trip(docs, texts, spark):
    encoder = Tokenizer.from_file(tokenizer_path())
    encoder.encode_special_tokens = True
    pieces = packing.token_pieces(docs, tokenizer_path(), 256, with_ids=True)
    rows = packing.packed_sequences(pieces, 256, part_rows=20).collect()
    whole = {}
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.length == len(r.ids)
        whole.setdefault(r.doc_id, {})[r.piece] = r.ids
    for i, t in texts.items():
        ids = [x for k in sorted(whole[i]) for x in whole[i][k]]
        assert ids == encoder.encode(t or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert packing.packed_sequences(packing.token_pieces(empty(spark), tokenizer_path(), 256), 256).count() == 0


def test_pipeline_returns_the_tokens(docs, spark):
    rows = corpus_pipeline.packed_tokens(spark, docs, "").collect()
    assert len(rows) >= docs.count()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(6)
    for _ in range(200):
        lengths = -np.sort(-rng.integers(1, 65, rng.integers(1, 60)))
        _, _, free = packing.best_fit(lengths, 64)
        assert -(-lengths.sum() // 64) <= packing.fewest_sequences(lengths, 64) <= len(free)
    assert packing.fewest_sequences(np.array([40, 40, 40]), 64) == 3


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=(30, 16))
    x = np.concatenate([centre[i % 30] + rng.normal(size=16) * 0.03 * (i % 5) for i in range(600)]).reshape(600, 16)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, x[0].tolist(), None), (604, [1.0, None], 1), (605, x[0].tolist(), 0), (606, [], 0)]
    found = vector_dedup.linked_vectors(spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>, label int")).collect()
    x, label = np.vstack([x, x[:1]]), np.r_[np.arange(600) % 2, 0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    ids = np.r_[np.arange(600), 605]
    root = ids.copy()
    for _ in range(20):
        root = np.minimum(root, np.where(links, root, 10**6).min(1))
    want = {int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(1), root)}
    assert len(found) == 608
    assert all((r.n_links, r.component_id) == want.get(r.vec_id, (0, r.vec_id)) for r in found)


def test_archives_round_trip(spark, tmp_path):
    # Made up for the test: an address with a line break must not add a header.
    pages = spark.createDataFrame([(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nX: y", "<p>é</p>"), (2, None, None), (4, "u", ""), (5, "v", "WARC/1.1\r\n\r\n" * 9)],
                                  "page_id long, url string, html string")
    warc.archive_pages(pages, f"{tmp_path}/w")
    read = warc.read_archives(spark, f"{tmp_path}/w")
    rows = {r.record_id: r for r in read.collect()}
    assert len(rows) == 5 and rows["urn:page:3"].refers_to == "urn:page:1" and rows["urn:page:4"].refers_to == "urn:page:2"
    for i, html in ((1, "<p>é</p>"), (2, ""), (5, "WARC/1.1\r\n\r\n" * 9)):
        r = rows[f"urn:page:{i}"]
        assert bytes(r.payload).decode() == html and r.payload_bytes == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert {r.record_id for r in read.where("record_type = 'revisit'").collect()} == {"urn:page:3", "urn:page:4"}
    assert read.where(F.col("record_id").isin("urn:page:5", "x")).count() == 1
    assert os.listdir(f"{tmp_path}/w")
    warc.archive_pages(pages.where("page_id > 9"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_classifiers_on_unseen_texts(spark, docs):
    rng = np.random.default_rng(10)
    kinds = {"aa": "ba da ga lo mi".split(), "bb": "str onk ulp est ich".split()}
    rows = [(i, made_up_text(rng, 20, kinds[k]), k) for i in range(600) for k in [("aa", "bb")[i % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    small = subword_embeddings.SubwordClassifier(steps=300, lower=True)
    model = fit_languages(known.where("doc_id < 400"), small)
    assert all(r.lang_pred == r.lang for r in predicted_languages(known.where("doc_id >= 400"), model).collect())
    odd = {r.doc_id: r for r in predicted_languages(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 and not odd[i].accepted for i in (45, 46, 47)) and odd[40].extra == "kept"
    labels = known.select("doc_id", F.expr("cast(lang = 'aa' as int)").alias("quality"))
    judge = fit_quality(known, labels.where("doc_id < 400"), small)
    assert all(r.predicted == (r.doc_id + 1) % 2 for r in quality_scores(known.where("doc_id >= 400"), judge).collect())
    assert {r.doc_id: r.score for r in quality_scores(docs, judge).collect()}[45] == 0
    assert quality_scores(docs, fit_quality(known, labels.where("doc_id < 0"), small)).where("score > 0").count() == 0


def test_text_scores(spark, docs, texts):
    marked = docs.withColumn("learned", F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False)))
    split = {i: [*WORD.findall((t or "").lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in split.items() if i % 5 != 1 for w in ws) + Counter(split[40])
    total, distinct = sum(counts.values()), len(counts)
    rows = text_scoring.scored_texts(marked, tokenizer_path()).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = split[40 if r.doc_id is None else r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_token_surroundings_cover_all_texts(spark):
    """Every learned text counts, whatever the size of the training sample."""
    rng = np.random.default_rng(8)
    texts = [rng.integers(0, 50, rng.integers(1, 90)).astype(np.uint16) for _ in range(60)]
    rows = spark.createDataFrame([(i, True, bytearray(t.tobytes())) for i, t in enumerate(texts)], "text_key long, learned boolean, ids binary")
    near, counts = text_scoring.token_surroundings(rows, 200)
    assert counts.tolist() == np.bincount(np.concatenate(texts), minlength=200).tolist()
    pairs = Counter(x for t in texts for gap in (1, 2, 3, 5, 8) for a, b in zip(t.tolist(), t.tolist()[gap:]) for x in (a, b))
    assert near.sum(1).tolist() == [pairs[i] for i in range(200)]
    model = text_scoring.fit_attention(rows, 200, sample_texts=0)
    assert (np.abs(model.p["x"][:50]).sum(1) > 0).all()
