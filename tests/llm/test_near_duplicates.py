"""Near duplicates against all pairs of shingle sets."""

import random
import re

import pytest

from shopsight.llm import near_duplicates
from shopsight.llm.near_duplicates import drop_near_duplicates, label_near_duplicates


def brute_force(rows, size=2, percent=80):
    sets = []
    for _, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, _) in enumerate(rows):
        for m in range(k):
            common = len(sets[k] & sets[m])
            if common and 100 * common >= percent * (len(sets[k]) + len(sets[m]) - common):
                a, b = sorted((root(i), root(rows[m][0])))
                parent[b] = a
    return {i: (len(s), root(i), root(i) == i) for (i, _), s in zip(rows, sets)}


def edited(words, draw, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, size):
    draw = random.Random(size)
    texts = [None, "", " \t", "one", "One", "a b", "a b c", "a b c d e", "x a b c d", "a b c d e f", "É b", "é b"]
    for _ in range(60):  # made-up texts with copies that are edited lightly or heavily
        base = [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(draw.choice([5, 6, 8, 30, 200]))]
        texts += [edited(base, draw, draw.randint(0, max(1, len(base) // 15))) for _ in range(draw.choice([1, 2, 5]))]
    original = [f"v{i}" for i in range(150)]
    texts += [edited(original, draw, draw.randint(1, 6)) for _ in range(150)]  # one long list
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n int, class string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in label_near_duplicates(docs, size).collect()}
    assert got == brute_force(rows, size)


def test_no_link_is_lost_in_long_lists(spark, monkeypatch):
    """Copies of copies, some similar only to another copy that is not typical."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 4)
    monkeypatch.setattr(near_duplicates, "TYPICAL", 1)
    monkeypatch.setattr(near_duplicates, "PART", 10)
    draw = random.Random(3)
    original = [f"v{i}" for i in range(150)]
    texts = [edited(original, draw, draw.randint(1, 12)) for _ in range(100)]  # made-up texts
    texts += [edited(draw.choice(texts).split(), draw, draw.randint(1, 8)) for _ in range(100)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in label_near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (2, "w " * 200_000)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in label_near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 2]
    assert label_near_duplicates(docs.limit(0)).count() == 0
