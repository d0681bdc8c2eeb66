"""Likelihoods: base scores by hand, held-out gain, a proper distribution and right gradients."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopsight.llm import language_model
from shopsight.llm.language_model import looks, looks_of, score_likelihood
from shopsight.llm.recurrent import Network, ranges


def made_up(n):
    """Invented texts in two vocabularies, which a state can tell apart."""
    draw, rows = random.Random(1), []
    for i in range(n):
        stem = "ab"[i % 2]
        rows.append((i, " ".join(f"{stem}{int(draw.paretovariate(0.7)) % 900}" for _ in range(draw.randint(0, 80)))))
    return rows + [(n, None), (n + 1, "É a1\x0bA1  never-seen"), (n + 2, ""), (n + 3, "a1 " * 30_000)]


def test_scores(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows] + [(601, rows[601][1], 0.0), (None, "a", 0.0)],
                                 "doc_id long, text string, score double")
    got = {r.doc_id: r for r in score_likelihood(docs, F.col("doc_id") % 4 != 1, frequent=50, known=200).collect()}
    counts, tokens = Counter(), {}
    for i, text in rows:
        tokens[i] = [*(w.decode() for w in (text or "").replace("A", "a").encode().split()), " "]
        counts.update(tokens[i] * (i % 4 != 1))
    n, v = counts.total(), len(counts)
    assert sorted(got) == sorted(tokens)
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held = [i for i in tokens if i % 4 == 1 and 5 < len(tokens[i]) < 100]
    assert sum(got[i].score for i in held) > 0.95 * sum(got[i].base_score for i in held)
    assert all(r.score < 0 for r in got.values())


def test_network_learns_from_all_documents(spark, monkeypatch):
    """Two words alternate, but only in made-up documents that come last by the hash of their ids."""
    monkeypatch.setattr(language_model, "SHARE", 150_000)
    ids = [r.id for r in spark.range(2_800).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, "z" if k < 2_000 else "x y " * 200) for k, i in enumerate(ids)] + [(2_800, "x y " * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    row = score_likelihood(docs, F.col("doc_id") < 2_800).where("doc_id = 2800").first()
    assert row.score > 0.5 * row.base_score


def test_probabilities_of_one_word_texts_sum_to_one(spark):
    """Every known word and one unseen word for each class of looks, as first words of a text."""
    docs = spark.createDataFrame([(0, "a b b ccccc dddddd, é x. x."), (1, "b b a")], "doc_id long, text string")
    known = ["a", "b", "ccccc", "dddddd,", "é", "x.", ""]
    unseen = [f"{'é' if i & 8 else 'q'}{'q' * (i % 4 * 4)}{'.' if i & 4 else 'q'}" for i in range(16)]
    assert [looks_of(w) for w in unseen] == list(range(16))
    tests = spark.createDataFrame([(10 + i, w) for i, w in enumerate(known + unseen)], "doc_id long, text string")
    fit = {"frequent": 3, "known": 4}
    firsts = score_likelihood(docs.union(tests), F.col("doc_id") < 2, **fit).where("doc_id >= 10").collect()
    assert len(firsts) == 23 and sum(10 ** r.score for r in firsts) <= 1.0


def test_empty_and_untrained(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = score_likelihood(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert score_likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_looks_agree(spark):
    samples = ["a", "abcd.", "é", "日本語テスト", "x" * 30, "!", "🙂🙂🙂🙂🙂"]
    got = spark.createDataFrame([(w,) for w in samples], "w string").select(looks(F.col("w"))).collect()
    assert [r[0] for r in got] == [looks_of(w) for w in samples]


def test_network_is_a_distribution_and_gradients_are_right():
    frequency = np.array([50, 30, 20, 10, 5, 5, 3, 2, 9, 4], float)
    net = Network(ranges(frequency[:8], 3), 2, frequency, width=4)
    h = np.random.default_rng(0).standard_normal((1, 4)).astype(np.float32)
    assert abs(np.exp([net.output(h, np.array([i]))[0][0] for i in range(10)]).sum() - 1) < 1e-5
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids, states = np.array([1, 7, 9, 4]), np.random.default_rng(1).standard_normal((4, 4))
    grads = {k: np.zeros_like(v) for k, v in net.p.items()}
    _, back = net.output(states, ids, grads)
    for array, grad in ((net.p["word"], grads["word"]), (net.p["class"], grads["class"]), (states, back)):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        array[at] += 1e-5
        up = -net.output(states, ids)[0].sum()
        array[at] -= 2e-5
        assert abs((up + net.output(states, ids)[0].sum()) / 2e-5 - grad[at]) < 1e-4


def test_training_carries_state():
    """The first word of each text decides the rest, five words later too."""
    draw = np.random.default_rng(0)
    texts = [[k, *[2] * 4, k, 3] for k in draw.integers(0, 2, 4000)]
    stream = np.array(sum(texts, []), np.int32)
    net = Network([0, 4], 0, np.bincount(stream).astype(float), width=8)
    net.fit(stream, end=3, passes=12, rate=0.03)
    right, wrong = net.score([np.array([0, *[2] * 4, 0, 3]), np.array([0, *[2] * 4, 1, 3])])
    assert right - wrong > 2


def test_recurrent_gradients_are_right():
    """Against the change of the loss over one window, with a text's end inside it."""
    frequency, end = np.array([50, 30, 20, 10, 5, 9, 4], float), 2
    net = Network(ranges(frequency[:5], 2), 2, frequency, width=3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids = np.array([[0, 1, 2, 5, 1, 0], [4, 1, 1, 6, 0, 2]])
    grads = net.learn(np.zeros((2, 3)), ids, end)[1]

    def loss():
        return -net.score([np.array(t) for t in ([0, 1, 2], [5, 1, 0], [4, 1, 1, 6, 0, 2])]).sum()

    for name in ("input", "state", "word", "class"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        net.p[name][at] += 1e-4
        up = loss()
        net.p[name][at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - grads[name][at]) < 1e-3, name
        net.p[name][at] += 1e-4
