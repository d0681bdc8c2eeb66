"""The tree of openings against a dictionary of all prefixes, over one range and over many."""

import hashlib
import random

import pytest

from shopsight.llm import conversation_tree as module
from shopsight.llm.radix_tree import RadixTree


def expected(turns, more=()):
    found = {i: [] for i in more}
    for i, turn, role, text in turns:
        if i is not None:
            found.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {i: tuple(x[2:] for x in sorted(found[i])) for i in found}
    members = {}
    for i, path in whole.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        ends = ",".join(str(i) for i in sorted(ids) if whole[i] == path)
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                  len(leaves), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def frame(spark, turns):
    return spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, path string")


@pytest.mark.parametrize("size", [50_000, 7])
def test_every_opening_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(module, "RANGE", size)
    monkeypatch.setattr(module, "IDS", 4)
    draw = random.Random(7)
    # Made-up turns: few texts, so that openings meet; every third conversation is the same, one is long.
    turns = [(i, t, "ab"[t % 2], "x" * t if i % 3 == 0 else draw.choice(["", "é", "yes", "no no"]))
             for i in range(60) for t in range(3 if i % 3 == 0 else draw.randrange(6))]
    turns += [(99, t, "a", "long") for t in range(300)]
    turns += [(70, None, "a", "first"), (70, 0, None, None), (70, 0, "a", "tie"), (70, 0, "a", "tie"), (None, 0, "a", "nobody")]
    ids = spark.createDataFrame([(i,) for i in (*range(60), 80, None)], "conv_id long")
    got = module.conversation_tree(frame(spark, turns), ids).collect()
    want = expected(untied(turns), [*range(60), 80])
    assert len(got) == len(want) and set(map(tuple, got)) == want


def untied(turns):
    """Turns in the order that breaks ties by what they hold, which is a hash here."""
    def key(x):
        role, text = x[2] or "", x[3] or ""
        return (x[1] is not None, x[1] or 0, hashlib.md5(f"{len(role)} {role}{text}".encode()).hexdigest())
    return [(i, n, *rest[2:]) for n, (i, *rest) in enumerate((x[0], *x) for x in sorted(turns, key=key))]


def test_no_conversations(spark):
    assert module.conversation_tree(frame(spark, [])).collect() == []


def test_radix_tree_keeps_all_keys_in_every_layout():
    draw = random.Random(1)
    keys = {bytes(draw.choices(range(256), k=draw.randrange(5))) for _ in range(3000)}
    keys |= {b"p" + bytes([i]) for i in range(40)} | {b"q" + bytes([i]) for i in range(10)} | {b"long" * 50, b"long" * 49 + b"lone", b""}
    tree = RadixTree()
    for key in draw.sample(sorted(keys), len(keys)):
        tree.put(key, key)
    assert {node.value for node, _, _ in tree.bottom_up() if node.value is not None} == keys
    assert all([*tree.way(key)][-1].value == key for key in keys)
    assert {256 if node.keys is None else len(node.keys) == 256 for node, _, _ in tree.bottom_up()} == {256, True, False}
