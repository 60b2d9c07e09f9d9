"""The attention model learns from windows of every text, short ones included."""

import pickle
from time import thread_time

import numpy as np
import pyarrow as pa
import pytest

from transitlens.llm.attention_model import CONTEXT, SCORED, AttentionModel, training_windows
from transitlens.llm.queries import tokenizer_path
from transitlens.llm.text_scoring import scored_texts, text_windows, trained_on_all


def test_windows_hold_the_text_around_them():
    rng = np.random.default_rng(4)
    lengths = np.array([2, 1, 30, 33, 34, 500, 3000])
    ids = rng.integers(0, 60000, lengths.sum()).astype(np.uint16)
    wanted = np.minimum(-(-(lengths - 1) // SCORED), 3)
    rows = training_windows(ids, lengths, wanted, rng.integers(0, 99, len(lengths)))
    expected = {}
    for text in np.split(ids.astype(int), np.cumsum(lengths)[:-1]):
        for first in range(0, len(text) - 1, SCORED):
            at = range(first - CONTEXT, first + SCORED + 1)
            expected[tuple(int(text[i]) if 0 <= i < len(text) else -1 for i in at)] = len(text)
    found = [expected[tuple(r)] for r in rows.tolist()]
    assert [found.count(n) for n in lengths] == wanted.tolist() and len({tuple(r) for r in rows.tolist()}) == len(rows)


@pytest.mark.parametrize("length", [4, 60])
def test_order_of_words_counts(spark, length):
    """Invented texts in which two words take turns; texts that break the order are less likely."""
    rows = [(i, " ".join(("red", "blue")[(i + k) % 2] for k in range(length)), True) for i in range(300)]
    rows += [(900, " ".join(["red", "blue"] * (length // 2)), False), (901, " ".join(["red"] * (length // 2) + ["blue"] * (length // 2)), False)]
    score = {r.doc_id: r.score for r in scored_texts(spark.createDataFrame(rows, "doc_id long, text string, learned boolean"), tokenizer_path()).collect()}
    assert score[900] > score[901] + 1 and score[900] > -1.5


def test_every_token_is_learnt_from(spark):
    """A long text gives all its windows, and the vectors of all its tokens are trained."""
    ids = np.random.default_rng(2).permutation(3000).astype(np.uint16)
    part = pa.RecordBatch.from_pydict({"text_key": pa.array([7 << 20]), "ids": pa.array([ids.tobytes()], pa.binary())})
    rows = text_windows(part)
    assert sorted(rows[:, CONTEXT + 1:][rows[:, CONTEXT + 1:] >= 0]) == sorted(ids[1:])
    model = AttentionModel().fit(rows[:0], np.random.default_rng(3).integers(1, 9, (3001, 32)), np.ones(3001))
    before = model.p["x"].copy()
    texts = spark.createDataFrame([(7 << 20, bytearray(ids.tobytes()))], "text_key long, ids binary")
    moved = (trained_on_all(texts, model).p["x"] != before).any(1)
    assert moved[ids[:-1]].all() and not moved[3000]


def small_model() -> AttentionModel:
    rng = np.random.default_rng(6)
    return AttentionModel().fit(np.zeros((0, CONTEXT + SCORED + 1), np.int32), rng.integers(1, 9, (40000, 32)), rng.integers(1, 99, 40000))


def test_a_model_sent_to_a_task_learns_as_fast():
    """Tasks get the model pickled, which must not make its steps slower."""
    here, moments = small_model(), ({}, {})
    sent = pickle.loads(pickle.dumps(here))
    rows = np.random.default_rng(7).integers(0, 40000, (64, CONTEXT + SCORED + 1)).astype(np.int32)
    took = [[], []]
    for _ in range(15):
        for k, model in enumerate((here, sent)):
            began = thread_time()
            for _ in range(4):
                model.step(rows, moments[k], 0.002)
            took[k].append(thread_time() - began)
    assert min(took[1]) < 1.5 * min(took[0])


def test_token_vectors_follow_the_slope_of_the_scores():
    """A step moves a token's vector by what a small change of it does to the text's score."""
    model, rng = small_model(), np.random.default_rng(5)
    ids = rng.integers(0, 30, 75).astype(np.uint16)
    lengths = np.array([len(ids)])
    rows = training_windows(ids, lengths, -(-(lengths - 1) // SCORED), np.zeros(1, int))
    slope = np.zeros((30, model.width))
    for token, i in np.ndindex(slope.shape):
        for way in (0.02, -0.02):
            model.p["x"][token, i] += np.float32(way)
            slope[token, i] += model.log10_scores(ids, lengths)[0] * np.log(10) / (len(ids) - 1) / (2 * way)
            model.p["x"][token, i] -= np.float32(way)
    before = model.p["x"].copy()
    model.step(rows, {}, 0.0)
    moved = (model.p["x"] - before)[:30] / (20 * model.rate)
    assert np.abs(moved).max() > 0.01 and np.allclose(moved, slope, atol=2e-4)
