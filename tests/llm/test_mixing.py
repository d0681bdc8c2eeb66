"""Mixing against a recursive division of the budget, and prefixes of whole epochs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopsight.llm.mixing import first_tokens, mix

WEIGHTS = {("web",): 3.0, ("books",): 1.0, ("web", "en"): 2.0, ("web", "xx"): 0.0, ("books", "en", "s1"): 4.0}


def divided(node, budget, tokens, epochs):
    """Budgets of the leaves under ``node``, filling children step by step."""
    if len(node) == 3:
        return {node: budget}
    children = sorted({p[:len(node) + 1] for p in tokens if p[:len(node)] == node and usable(p)})
    room = {c: sum(n * epochs for p, n in tokens.items() if p[:len(c)] == c and usable(p)) for c in children}
    given, open_ = {}, set(children)
    while open_:
        level = (budget - sum(given.values())) / sum(WEIGHTS.get(c, 1) for c in open_)
        full = {c for c in open_ if room[c] <= level * WEIGHTS.get(c, 1) * (1 + 1e-12)}
        given |= {c: room[c] if c in full else level * WEIGHTS.get(c, 1) for c in (full or open_)}
        open_ = open_ - full if full else set()
    return {k: v for c in children for k, v in divided(c, given[c], tokens, epochs).items()}


def usable(path):
    return all(WEIGHTS.get(path[:i], 1) > 0 for i in range(1, 4))


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.9, 3), (1.5, 2), (9.0, 2)])
def test_budgets_and_prefixes(spark, share, epochs):
    rows = [(i, " ".join(["w"] * (i % 17)), ("web", "books", None)[i % 3], ("en", "de", "xx")[i % 5 % 3], f"s{i % 7 % 4}", 1)
            for i in range(600)] + [(600, None, "web", "en", "s0", 1)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, path int")
    got = mix(docs, [F.col("domain"), F.col("lang"), F.col("source")], WEIGHTS, share, epochs).collect()
    tokens = defaultdict(int)
    for _, text, *path, _ in rows:
        tokens[tuple(p or "" for p in path)] += len((text or "").split())
    room = sum(n * epochs for p, n in tokens.items() if usable(p))
    want = divided((), min(int(sum(tokens.values()) * share), room), tokens, epochs)
    taken, cut, seen = defaultdict(int), defaultdict(int), set()
    for r in got:
        taken[tuple(r.path)] += r.taken
        cut[tuple(r.path)] += r.taken < r.n_tokens
        assert (r.doc_id, r.epoch) not in seen and r.epoch < epochs
        seen.add((r.doc_id, r.epoch))
    assert all(abs(taken[p] - n) <= 1 for p, n in want.items()) and max(cut.values()) <= 1
    assert not any(p[:2] == ("web", "xx") for p in taken)


def test_empty_table_and_text_prefix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mix(docs, [F.col("lang")], {}, 0.5).count() == 0
    assert spark.range(1).select(first_tokens(F.lit(" a\tb  c d"), F.lit(3))).first()[0] == "a b c"
