"""Collocations against counting every phrase, in one batch and in many."""

import random
import re
from collections import Counter

import pytest

import shopsight.llm.collocations as module


def expected(rows, top, least, longest):
    result = set()
    for lang in {x or "und" for x, _ in rows}:
        f, n = Counter(), 0
        for own, text in rows:
            if (own or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    n += len(w)
                    f.update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
        likely = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in likely.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        found = []
        for p, a in likely.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}
    return result


def made_up(seed=5, size=400):
    """Made-up texts: common words, fixed phrases inside others, odd white space, signs and languages."""
    draw = random.Random(seed)
    fixed = ["New York City", "new york", "a b c d e f", "b c d", "é ü", "x y z", "to be or not", "not to be"]
    texts = []
    for i in range(size):
        parts = [draw.choice(fixed) if draw.random() < 0.4 else draw.choice("a b c the of x".split()) for _ in range(draw.randrange(60))]
        texts.append((draw.choice(["en", "en", "de", None]), "".join(p + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for p in parts)))
    return texts + [("en", None), ("en", ""), ("fr", "only one"), ("de", "A b " * 5000), texts[0], texts[0]]


def run(spark, rows, **options):
    frame = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, phrase int")
    return module.collocations(frame.repartition(3), **options).collect()


@pytest.mark.parametrize("top, batch, stretch, bits", [(2000, module.BATCH, module.STRETCH, module.MOST_BITS), (12, 60, 3000, 1 << 10)])
def test_matches_brute_force(spark, monkeypatch, top, batch, stretch, bits):
    monkeypatch.setattr(module, "STRETCH", stretch)
    monkeypatch.setattr(module, "SLICE", 50)
    monkeypatch.setattr(module, "MOST_BITS", bits)
    got = run(spark, made_up(), top=top, least=10, batch=batch)
    want = expected(made_up(), top, 10, 5)
    assert len(got) == len(want) > 20 and set(map(tuple, got)) == want


def test_nothing_frequent(spark):
    assert run(spark, [("en", "a b a b"), (None, None)]) == []
    assert run(spark, []) == []
