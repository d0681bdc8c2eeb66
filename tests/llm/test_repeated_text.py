"""Repeated strings against a dictionary of all strings of 100 bytes."""

import random

import numpy as np
import pytest

from shopsight.llm import repeated_text


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, np.int8)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at + 1:at + 101] = 1
            seen.add(data[at:at + 100])
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), data[:0] + bytes(np.frombuffer(data, np.uint8)[gone[1:-1] == 0]))
    return out


def made_up(seed):
    """Invented texts that share passages, hold periodic stretches and split characters."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeinrstöé", k=draw.randint(1, 7)))
    passages = [" ".join(word() for _ in range(draw.randint(12, 60))) for _ in range(12)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 500, "ab" * 300, "abcdefg " * 40, "日本語" * 60]
    for _ in range(120):
        parts = [draw.choice(passages) if draw.random() < 0.3 else " ".join(word() for _ in range(30)) for _ in range(draw.randint(1, 6))]
        texts += [" ".join(parts)] * draw.choice([1, 1, 1, 2])
    return [(i * 3, t) for i, t in enumerate(draw.sample(texts, len(texts)))]


@pytest.mark.parametrize("bucket", [20_000, 2])
def test_removed_bytes_match_brute_force(spark, bucket, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET", bucket)
    monkeypatch.setattr(repeated_text, "CHUNK", 3_000)
    rows = made_up(bucket)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, gram int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    want = brute_force(rows)
    assert {i for i in want if got[i] != want[i]} == set() and len(got) == len(rows)


def test_common_line_is_sorted_in_bounded_groups(spark, monkeypatch):
    """A short line between different made-up texts puts one stretch of each into the same bucket."""
    sort_all = repeated_text.repeated

    def bounded(texts):
        assert sum(map(len, texts)) < 15_000
        return sort_all(texts)

    monkeypatch.setattr(repeated_text, "repeated", bounded)
    monkeypatch.setattr(repeated_text, "BUCKET", 20)
    monkeypatch.setattr(repeated_text, "CHUNK", 3_000)
    draw = random.Random(5)
    noise = lambda: "".join(draw.choices("abcdefghij ", k=110))
    line = "this line stands in every one of the documents, between others"
    rows = [(i, noise() + line + noise()) for i in range(300)]
    rows += [(300 + i, rows[i][1][40:]) for i in range(20)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(300)) + "end"
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (2, long + "!")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeats(docs).collect())
    assert got[0] == (0, 0) and got[1] == got[2] and got[3] == (2, 303)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
