"""Toxicity by compression distance.

Text that resembles what a compressor has seen gets shorter. Two zstandard
dictionaries are trained, one on ordinary and one on toxic text; every window of
a document is compressed with both, and the bytes that the toxic dictionary
saves are the evidence. The threshold on that evidence is calibrated on labelled
documents that neither dictionary saw.

Most of a toxic document is ordinary text, so training goes in rounds. Each one
takes the windows that the toxic dictionary shortens most: those of toxic
documents train the next toxic dictionary, those of ordinary documents were
mistaken and are added to the ordinary one. Both dictionaries end in the same
ordinary text, so that windows without toxic content compress to the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.text import documents, lower_ascii, words
from shopsight.session import cut_lineage

WINDOW_BYTES = 80
#: Sizes of the first ordinary dictionary, of what each round adds to it, and of the toxic one.
ORDINARY_BYTES, ADDED_BYTES, TOXIC_BYTES = 32_000, 8_000, 4_000
ROUNDS = 5
#: Windows of each document that take part in a round's training.
TELLING = 3


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 30_000, doc_id: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``most_labelled`` labelled documents, a third of them toxic if there are as many.

    The sample is chosen by a hash of the id, so it does not depend on order.
    Rows with a null id or label are not used, and a repeated id counts once.
    Without toxic or without ordinary documents every text gets the share of
    toxic labels as its score.
    """
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic"),
                          F.xxhash64(F.col(doc_id)).alias("draw")).where("doc_id is not null and toxic is not null")
    sample = (marks.where("toxic = 1").orderBy("draw", "doc_id").limit(most_labelled // 3)
              .union(marks.where("toxic <> 1").orderBy("draw", "doc_id").limit(most_labelled * 2 // 3)))
    # The sample's size is bounded by the parameter, so its ids can be broadcast.
    chosen = cut_lineage(documents(docs, doc_id, text).join(F.broadcast(sample.dropDuplicates(["doc_id"])), "doc_id"))
    fit, check = chosen.where("draw % 3 <> 0"), chosen.where("draw % 3 = 0")
    split = words(lower_ascii(F.col("text")))
    spoken = fit.select((F.col("toxic") == 1).cast("int").alias("toxic"), "text", split.alias("words"), "draw")
    # Near copies would make one text look typical of its class: one document per rarest-hash pair stays.
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    at = 1 + F.pmod(F.col("draw"), F.greatest(F.size("words"), F.lit(1))).cast("int")
    spoken = cut_lineage(spoken.select("toxic", "text", F.array_join(F.slice("words", at, 30), " ").alias("passage"),
                                       F.array_min(pairs).alias("first")).dropDuplicates(["toxic", "first"]))
    sizes = {r["toxic"]: r["count"] for r in spoken.groupBy("toxic").count().collect()}
    n, m = sizes.get(1, 0), sizes.get(0, 0)
    if not n or not m:
        return ToxicityModel(b"", b"", (logit((n + 0.5) / (n + m + 1)),))

    ordinary, toxic = train([r[0].encode() for r in spoken.where("toxic = 0").select("passage").collect()], ORDINARY_BYTES), b""
    for _ in range(ROUNDS):
        # A few windows of each document in a sample of bounded size.
        found = telling(spoken.select("toxic", "text"), ToxicityModel(ordinary, toxic, ())).collect()
        ordinary = train([w for r in found if not r["toxic"] for w in r["windows"]], ADDED_BYTES, segment=12) + ordinary
        toxic = train([w for r in found if r["toxic"] for w in r["windows"]], TOXIC_BYTES, segment=12) + ordinary
    bare = ToxicityModel(ordinary, toxic, ())
    seen = [(r["evidence"], r["toxic"] == 1) for r in evidence(check.select("toxic", "text"), bare).collect()]
    return ToxicityModel(ordinary, toxic, calibrate(seen, n / (n + m)))


def train(passages: list[bytes], size: int, segment: int = 0) -> bytes:
    """A dictionary's content, made of segments of about that many bytes; too little text to train on serves as it is."""
    try:
        return zstandard.train_dictionary(size, sorted(passages), k=segment, d=8 if segment else 0).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(sorted(passages))[-size:]


def telling(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(toxic, windows): the windows of each text that the toxic dictionary shortens most.

    While there is none, those that the ordinary dictionary shortens least.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = compressor(shared.value.ordinary).compress
        marked = compressor(shared.value.toxic).compress if shared.value.toxic else None

        def gain(window: bytes) -> float:
            if marked:
                return len(plain(window)) - len(marked(window))
            return len(plain(window)) / len(window) if len(window) >= WINDOW_BYTES else 0

        for batch in batches:
            best = [heapq.nlargest(TELLING, ((gain(w), w) for w in windows(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([[w for g, w in b if g > 0] for b in best], pa.list_(pa.binary()))],
                names=["toxic", "windows"])

    return docs.mapInArrow(choose, "toxic int, windows array<binary>")


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def calibrate(seen: list[tuple[list[float], bool]], share: float) -> tuple[float, ...]:
    """Logistic regression of the label on the evidence, by Newton steps with a small ridge."""
    if not seen:
        return (logit(share),)
    x = np.array([[1.0, *e] for e, _ in seen])
    y = np.array([t for _, t in seen], float)
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, w))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=5, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def windows(text: str) -> Iterator[bytes]:
    """The whole lower-cased text in windows of at least ``WINDOW_BYTES`` that end between words."""
    plain = b" ".join(text.lower().encode().split())
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + WINDOW_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end]
        at = end + 1


def evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``evidence`` in place of text: bytes saved in the best window, in the best three, and length."""
    rest = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, marked = compressor(shared.value.ordinary).compress, compressor(shared.value.toxic).compress
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                saved = [len(plain(w)) - len(marked(w)) for w in windows(text)]
                best = heapq.nlargest(3, saved)
                rows.append([float(max(best, default=0)), float(sum(best)), float(np.log1p(len(saved)))])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*rest, "evidence"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(rest).schema)
    return docs.mapInArrow(weigh, f"{kinds}, evidence array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted), one row per input row.

    ``score`` is the probability that the text is toxic, ``predicted`` is 1
    from 0.5 on. The whole text counts; null and empty texts get the score of
    a text without evidence.
    """
    intercept, *slopes = model.weights
    texts = documents(docs, doc_id, text)
    if slopes:
        found = evidence(texts, model)
        total: Column = sum((F.col("evidence")[i] * w for i, w in enumerate(slopes)), F.lit(intercept))
    else:
        found, total = texts, F.lit(intercept)
    score = 1 / (1 + F.exp(-total))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
