"""Collocations: each language's phrases whose words occur together far more often than apart.

A phrase is as strong as its weakest cut in two: its occurrences against those
of both parts. The search grows phrases from the left, best first. Whatever a
phrase grows to cannot be stronger than all words are against its first one,
and that bound orders the frontier. A pass over the texts grows the best part of
the frontier by a word and shows which phrases only ever stand inside a longer
one; the search ends when nothing left can reach the strength of the last phrase
that a language may report.

Passes count in numpy, one stretch of text at a time, and share only what can
matter: a filter of fixed size tells frequent words, pairs and the phrases to
grow from others. What it lets through by mistake is sorted out afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.text import LOWER, UPPER
from shopsight.session import cut_lineage

#: Lower-cases A-Z and marks what ends a piece by a byte that UTF-8 never has.
END = b"\xff"
BYTES = bytes.maketrans(UPPER.encode() + b".,;:!?\n\v\f\r", LOWER.encode() + END * 10)
#: Words that a task counts at a time, and bytes of a text that it splits at a time.
STRETCH, SLICE = 4_000_000, 16_000_000
#: Phrases that a pass grows, and bits of a filter: 16 for each phrase, up to 16 MB.
BATCH, MOST_BITS = 4_000_000, 1 << 27
MIX = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5, lang: str = "lang",
                 text: str = "text", batch: int = BATCH) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by strength.

    Phrases have two to ``longest`` words within a piece, which ends at any of
    ``.,;:!?`` or a line break, and occur ``a`` times, ``least`` or more. ``l``
    and ``r`` count the two parts of the weakest cut, ``n`` all words of the
    language; the score is 1000 * a * n / (l * r), rounded down. Phrases that
    only occur inside one longer phrase are left out. Ties go to the more
    frequent phrase, then to the first in byte order.

    Null texts are empty and a null language is ``und``. Repeated rows count
    each time; other columns are ignored. Without frequent phrases, a language
    has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words = cut_lineage(tally(texts, count_words))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    frequent = bit_filter(words)
    pairs = cut_lineage(tally(texts, lambda part: count_pairs(part, frequent.value)).where(F.col("a") >= least))
    paired = bit_filter(pairs)

    counts, new, scored, fates = words.union(pairs), pairs, None, None
    while True:
        fresh = strength(new, counts, totals)
        scored = cut_lineage(fresh if scored is None else scored.union(fresh))
        known = scored.withColumn("inside", F.when(F.col("size") == longest, False)) if fates is None else scored.join(
            fates, ["lang", "phrase"], "left").withColumn("inside", F.when(F.col("size") == longest, False).otherwise(F.col("inside")))
        settled = best(known.where("not inside"), top)
        bar = settled.where(F.col("rank") == top).select("lang", F.col("score").alias("bar"))
        frontier = cut_lineage(known.where("inside is null").join(bar, "lang", "left").where("bar is null or bound >= bar").select(
            "lang", "phrase", "size", "bound"))
        left = frontier.count()
        if not left:
            return settled.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        if left > batch:
            frontier = frontier.where(F.col("bound") >= frontier.agg(F.percentile_approx("bound", 1 - batch / left)).first()[0])
        # A longer phrase needs the counts of its right parts too, so these grow with it.
        w = F.split("phrase", " ")
        grown = cut_lineage(frontier.select("lang", F.explode(F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.array_join(
            F.slice(w, i, F.size(w)), " "))).alias("phrase")).distinct())
        chosen = bit_filter(grown)
        found = cut_lineage(texts.mapInArrow(lambda part: grow(part, paired.value, chosen.value, longest), f"{COUNTED}, seen long, before string, after string")
                            .groupBy("lang", "phrase").agg(F.sum("a").alias("a"), F.sum("seen").alias("seen"), *[
                                ((F.count(c) == F.sum("seen")) & (F.min(c) == F.max(c))).alias(c) for c in ("before", "after")]))
        chosen.unpersist()
        # What the filter mistook has counts too, but not all of its parts do.
        more = found.where("seen > 0").join(grown, ["lang", "phrase"], "left_semi").select(
            "lang", "phrase", F.coalesce(F.col("before") | F.col("after"), F.lit(False)).alias("inside"))
        fates = cut_lineage(more if fates is None else fates.union(more).dropDuplicates(["lang", "phrase"]))
        new = found.where(F.col("a") >= least).withColumn("start", F.regexp_extract("phrase", r"(?s)^(.*) [^ ]*$", 1)).join(
            grown.toDF("lang", "start"), ["lang", "start"], "left_semi")
        new = cut_lineage(new.select("lang", "phrase", "a").join(counts, ["lang", "phrase"], "left_anti"))
        counts = counts.union(new)


def strength(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut and the bound of whatever it grows to."""
    w = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", F.size(w).alias("size"), w.alias("w"), F.explode(F.sequence(F.lit(1), F.size(w) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "size", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("size")), " ").alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = lambda *c: " * ".join(f"cast({x} as decimal(18,0))" for x in c)
    cuts = cuts.withColumn("score", F.expr(f"(1000 * {whole('a', 'n')}) div ({whole('l', 'r')})"))
    return cuts.groupBy("lang", "phrase", "size", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("x"), F.max("l").alias("first")).select(
        "lang", "phrase", "size", "a", "n", "x.l", "x.r", "x.score", F.expr(f"(1000 * {whole('n')}) div first").alias("bound"))


def best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank; parts of a language are ranked before they meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


COUNTED = "lang string, phrase string, a long"


def tally(texts: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    return texts.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


class Words(dict):
    """Numbers for one language's words, given out as they appear; 0 ends a piece."""

    def __init__(self, words: list[bytes]):
        super().__init__({END: 0})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        return n


class Stretch:
    """Texts as word numbers, which also tell languages apart. Ends stand around every text, five of them at the last."""

    def __init__(self):
        self.words, self.first, self.langs, self.parts, self.size = [b""], [0], [""], [np.zeros(1, np.int32)], 0
        self.numbers: dict[str, Words] = {}

    def add(self, lang: str, text: bytes) -> None:
        numbers = self.numbers.setdefault(lang, Words(self.words))
        text = text.translate(BYTES).replace(b"\t", b" ")
        at = 0
        while at < len(text):
            end = text.find(b" ", at + SLICE) if len(text) > at + SLICE else -1
            end = len(text) if end < 0 else end
            found = text[at:end].replace(END, b" \xff ").split()
            known = len(self.words)
            self.parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            if len(self.words) > known:
                self.first.append(known)
                self.langs.append(lang)
            self.size += len(found)
            at = end
        self.parts.append(np.zeros(1, np.int32))

    def close(self) -> Stretch:
        self.ids = np.concatenate([*self.parts, np.zeros(5, np.int32)])
        # Words come in runs of one language.
        runs = np.diff([*self.first, len(self.words)])
        self.lang = pa.array(self.langs).take(pa.array(np.repeat(np.arange(len(runs)), runs)))
        seeds = [crc32(x.encode() + b"\0") for x in self.langs]
        self.hashes = np.fromiter((crc32(w, s) for s, a, n in zip(seeds, self.first, runs) for w in self.words[a:a + n]), np.uint64, len(self.words))
        self.text = pa.array(self.words, pa.binary()).view(pa.string())
        return self

    def hashed(self, at: np.ndarray, size: int) -> np.ndarray:
        h = np.zeros(len(at), np.uint64)
        for i in range(size):
            h = (h ^ self.hashes[self.ids[at + i]]) * MIX
        return h

    def groups(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the order of their phrases, and where each phrase begins among them."""
        key = self.ids[at].astype(np.int64)
        for i in range(1, size):
            if i > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.words) + self.ids[at + i]
        order = np.argsort(key, kind="stable")
        key = key[order]
        return at[order], np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])

    def rows(self, at: np.ndarray, size: int) -> list[pa.Array]:
        """Languages and phrases at some places."""
        parts = [self.text.take(pa.array(self.ids[at + i])) for i in range(size)]
        return [self.lang.take(pa.array(self.ids[at])), pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    now = Stretch()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            now.add(lang, text.as_py())
            if now.size >= STRETCH:
                yield now.close()
                now = Stretch()
    if now.size:
        yield now.close()


def counted(columns: list[pa.Array], *more: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
    columns = [*columns, *[pa.array(x, pa.int64()) if isinstance(x, np.ndarray) else x for x in more]]
    table = pa.table(columns, ["lang", "phrase", "a", "seen", "before", "after"][:len(columns)])
    return iter(table.to_batches(max_chunksize=100_000))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for x in stretches(batches):
        yield from counted([x.lang[1:], x.text[1:]], np.bincount(x.ids, minlength=len(x.words))[1:])


def count_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for x in stretches(batches):
        good = has(frequent, x.hashes * MIX)
        good[0] = False
        good = good[x.ids]
        places, starts = x.groups(np.flatnonzero(good[:-1] & good[1:]), 2)
        yield from counted(x.rows(places[starts], 2), np.diff(np.r_[starts, len(places)]))


def grow(batches: Iterator[pa.RecordBatch], paired: np.ndarray, chosen: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the chosen phrases with one more word, and the words beside each chosen phrase if they never differ."""
    for x in stretches(batches):
        inner = (x.ids[:-1] > 0) & (x.ids[1:] > 0)
        at = np.flatnonzero(inner)
        inner[at] = has(paired, x.hashed(at, 2))
        at = np.flatnonzero(inner)
        for size in range(2, longest):
            here = at[has(chosen, x.hashed(at, size))]
            places, starts = x.groups(here, size)
            if len(places):
                beside = []
                for words in (x.ids[places - 1], x.ids[places + size]):
                    low, high = np.minimum.reduceat(words, starts), np.maximum.reduceat(words, starts)
                    beside.append(x.text.take(pa.array(low, mask=(low != high) | (low == 0))))
                yield from counted(x.rows(places[starts], size), np.zeros(len(starts), int), np.ones(len(starts), int), *beside)
            places, starts = x.groups(here[inner[here + size - 1]], size + 1)
            nothing = pa.nulls(len(starts), pa.string())
            yield from counted(x.rows(places[starts], size + 1), np.diff(np.r_[starts, len(places)]), np.zeros(len(starts), int), nothing, nothing)
            at = at[inner[at + size - 1]]


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter knows; it may be mistaken about others."""
    place = hashes >> np.uint64(64 - (len(bits) * 64).bit_length() + 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_filter(phrases: DataFrame):
    """A broadcast filter that knows all (lang, phrase). It takes 16 MB at most, however many they are."""
    n = phrases.count()
    size = min(MOST_BITS, max(1 << 16, 1 << (16 * n).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 64, np.uint64)
        for batch in batches:
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                seed, h = crc32(lang.encode() + b"\0"), 0
                for word in phrase.encode().split(b" "):
                    h = (h ^ crc32(word, seed)) * int(MIX) & 0xFFFFFFFFFFFFFFFF
                place = h >> (65 - size.bit_length())
                bits[place >> 6] |= np.uint64(1 << (place & 63))
        used = np.flatnonzero(bits)
        yield pa.record_batch([pa.array(used), pa.array(bits[used].view(np.int64))], ["place", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bits)
