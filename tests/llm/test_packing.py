"""Packing: every id is placed once, and the number of sequences is close to the lower bound."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    """A lower bound: long pieces cannot share a sequence, and middling ones only fit their gaps in part."""
    best = 0
    for small in range(capacity // 2 + 1):
        alone = [x for x in lengths if x > capacity - small]
        half = [x for x in lengths if capacity // 2 < x <= capacity - small]
        rest = sum(x for x in lengths if small <= x <= capacity // 2)
        best = max(best, len(alone) + len(half) + max(0, -(-(rest - len(half) * capacity + sum(half)) // capacity)))
    return best


def check_plan(counts, capacity):
    slots = packing.plan(dict(counts), capacity)
    spans, ranks = defaultdict(list), defaultdict(list)
    for s in slots:
        for i in range(s.items):
            spans[s.first_sequence + i // s.each].append((s.start_at + i % s.each * s.length, s.length))
            ranks[s.length].append(s.first_rank + i)
    assert {x: sorted(r) for x, r in ranks.items()} == {x: list(range(n)) for x, n in counts.items()}
    for parts in spans.values():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at <= capacity
    return len(spans)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_whole_and_tight(seed):
    draw = random.Random(seed)
    lengths = [min(512, 1 + int(draw.lognormvariate(4.2, 1.1))) for _ in range(4000)]
    used = check_plan(Counter(lengths), 512)
    assert used <= 1.01 * sum(lengths) / 512 + 1


@pytest.mark.parametrize("counts", [{}, {1: 1}, {512: 7}, {257: 10}, {200: 9, 112: 9}, {1: 5000}, {300: 3, 212: 5}])
def test_plan_on_odd_histograms(counts):
    used = check_plan(counts, 512)
    if counts == {200: 9, 112: 9}:
        assert used == 6  # 200 + 200 + 112 fills a sequence


def test_documents(spark, tiny):
    own = Tokenizer.from_file(PATH)
    texts = [None, "", " ", "Ünï 日本\x1cx 🙂 it's <|endoftext|>", "word " * 3000, "a", "a"]  # made up
    texts += [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i // 2 * 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack(packing.tokenize_pieces(docs, PATH, 512), 512).collect()
    want, spans = Counter(), defaultdict(list)
    for i, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 512):
            part = ids[at:at + 512]
            want[i // 2 * 2, at // 512, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for parts in spans.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert sum(parts[-1]) <= 512
    assert len(spans) <= 1.01 * fewest([r.length for r in rows], 512) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize_pieces(docs, PATH)).count() == 0


def test_long_pieces_at_full_capacity():
    """Lengths that leave few short pieces for the gaps: within 2% of the tokens' own lower bound."""
    draw = random.Random(1)
    for low, high in ((1, 4096), (800, 3300)):
        lengths = [draw.randint(low, high) for _ in range(20_000)]
        assert check_plan(Counter(lengths), 4096) <= 1.02 * sum(lengths) / 4096 + 1
