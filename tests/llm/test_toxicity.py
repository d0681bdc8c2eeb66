"""Toxicity scores: accuracy on documents that took no part in the fit, and odd texts."""

import random

from shopsight.llm.toxicity import fit_toxicity, score_toxicity, windows

COMMON = ["river", "stone", "window", "carries", "under", "morning", "walked", "table", "quiet", "green", "letter", "north"]
MARKS = ["blorgish", "vexnard", "skrumpf", "drivelox"]  # made-up insults


def corpus(n):
    draw, rows = random.Random(3), []
    for i in range(n):
        text = [draw.choice(COMMON) + draw.choice(["", "s", "ing", "ly"]) for _ in range(draw.randint(30, 400))]
        toxic = i % 4 == 0
        for _ in range(4 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(MARKS))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1200)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 800] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if i >= 800]
    assert len(got) == 1200 and sum(p == y for p, y in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, " \t\n"), (None, "a")], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_one_class_only(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for label in (0, 1):
        model = fit_toxicity(docs, spark.createDataFrame([(1, label), (2, label)], "doc_id long, toxic int"))
        assert {r.predicted for r in score_toxicity(docs, model).collect()} == {label}
    nothing = fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, nothing).count() == 2


def test_windows_cover_the_text():
    text = "Word  another\n" * 50 + "x" * 500 + " end"
    assert b" ".join(windows(text)) == " ".join(text.lower().split()).encode()
