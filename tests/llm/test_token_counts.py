"""Token counts against the tokenizer on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shopsight.llm.token_cache import Remembered
from shopsight.llm.token_counts import count_tokens, frequent_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with awkward white space, special strings, other scripts and odd characters.
ODD = ["", None, " ", "   ", "a", " a", "a  b", "a   b\n  c \n\n d", "\n a", "a\t b\x0b  c", "it's they'll ' s", "x" * 5000,
       "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "naïve Ünï  日本語 テスト 🙂🙂 ", "a  b  c \x1c d\x1c e", "12 345,6 %%",
       "a 　 b", "tail  ", "a \xa0 \xa0 b", "\u0085 a", "é ́x"]


def test_counts_match_the_tokenizer(spark, tiny):
    own = Tokenizer.from_file(PATH)
    draw = random.Random(3)
    mixed = ["".join(draw.choices(["a", " ", "\xa0", "\n", "\u3000", "\t"], k=draw.randrange(12))) for _ in range(2000)]
    texts = ODD + mixed + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in count_tokens(docs, PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(own.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512), repr(text)[:80]


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_cache_forgets_but_stays_right():
    seen = Remembered(lambda words: [len(w) for w in words], {"known": 5}, most=3)
    for word in ("a", "bb", "ccc", "dddd", "eeeee"):
        seen.learn([word, "known"])
        assert seen[word] == len(word) and seen["known"] == 5
    assert len(seen) <= 4


def test_empty_partitions(spark):
    """Few pieces over many partitions leave some of them without any sketch to merge."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        texts = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
        assert sorted(frequent_pieces(texts.select("text"))) == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
