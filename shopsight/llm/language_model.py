"""Log-likelihood of whole documents under a recurrent language model.

A gated recurrent network reads each document word by word, its state carried
from the first word to the end mark. It predicts the class of the next word
and, for frequent words, the word itself. Words beyond those belong to classes
by their looks (script, punctuation, length), within which a word's
probability follows its count in the whole corpus, so every word ever seen has
its own probability and unseen words share one.

The network learns from all training documents. They are dealt into shares of
bounded size; in each round every share trains the same network further, and the
results are averaged by their number of words.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.recurrent import Network, ranges
from shopsight.llm.text import LOWER, UPPER, documents, lower_ascii, words
from shopsight.session import cut_lineage

#: The end of a document, counted as a word; no word holds a space.
END = " "
LOOKS = 16
PUNCTUATION = ".,;:!?"
#: Words that one task trains on in a round, about; a smaller corpus is one share.
SHARE = 3_200_000
ROUNDS = 2
RATE = 0.01
ASCII_LOWER = str.maketrans(UPPER, LOWER)


def looks(word: Column) -> Column:
    """A word's class by script, final punctuation and length; ``looks_of`` says the same in Python."""
    return (F.when(F.octet_length(word) > F.char_length(word), 8).otherwise(0)
            + F.when(F.right(word, F.lit(1)).isin(*PUNCTUATION), 4).otherwise(0)
            + F.least(F.lit(3), F.floor((F.char_length(word) - 1) / 4))).cast("int")


def looks_of(word: str) -> int:
    return 8 * (not word.isascii()) + 4 * (word[-1] in PUNCTUATION) + min(3, (len(word) - 1) // 4)


class Vocabulary(dict):
    """word -> id; words beyond the table get ``rare`` plus the class of their looks."""

    def __init__(self, table: dict[str, int], rare: int):
        super().__init__(table)
        self.rare = rare

    def __missing__(self, word: str) -> int:
        return self.rare + looks_of(word)


def score_likelihood(docs: DataFrame, train: Column, frequent: int = 4096, known: int = 100_000,
                     width: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per document.

    ``train`` says, from doc_id, which documents the model may learn from. Both
    scores are log10 probabilities: ``base_score`` that of independent words
    with add-one counts, ``score`` the network's. The network predicts the
    ``frequent`` most frequent words one by one. ``known`` is how many words
    each task keeps in memory; the others' counts are joined.
    Null and empty texts consist of the end mark. Rows that repeat an id count
    as copies of one document, and rows without an id are left out.
    """
    texts = documents(docs, doc_id, text).where("doc_id is not null")
    learned = texts.where(train)
    tokens = F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit(END)))
    counts = cut_lineage(learned.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count("*").alias("c")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # Bounded by ``known``: the words that each task looks up by itself. The end mark is always among them.
    table = {r["word"]: r["c"] for r in counts.orderBy(F.desc("c"), "word").limit(known).collect()}
    table.setdefault(END, 0)
    order = sorted(table, key=lambda w: (w != END, -table[w], w))
    head = sorted(order[:frequent], key=lambda w: -table[w])
    order[:frequent] = head
    mass = np.ones(LOOKS)  # of each class: its words' counts plus one each, and one for unseen words
    for r in counts.groupBy(looks(F.col("word")).alias("looks")).agg(F.sum(F.col("c") + 1).alias("mass")).collect():
        mass[r["looks"]] += r["mass"]
    for word in head:
        mass[looks_of(word)] -= table[word] + 1 if table[word] else 0
    vocabulary = {w: i for i, w in enumerate(order)}
    # What the network reads for each id: a frequent word itself, or else the class of its looks.
    seen_as = np.array([*range(len(head)), *(len(head) + looks_of(w) for w in order[frequent:]),
                        *(len(head) + i for i in range(LOOKS))], np.int32)
    log_count = np.log10(np.array([table[w] + 1.0 for w in order] + [1.0] * LOOKS))

    network = Network(ranges(np.array([table[w] for w in head], float), 48), LOOKS,
                      np.array([*(table[w] for w in head), *mass], float), width)
    train_network(network, learned, vocabulary, seen_as, -(-int(total) // SHARE))
    shared = texts.sparkSession.sparkContext.broadcast((network, vocabulary, seen_as, log_count, np.log10(mass)))
    kind = texts.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, vocabulary, seen_as, log_count, log_mass = shared.value
        rare, head = len(vocabulary), network.words
        lookup = Vocabulary(vocabulary, rare)
        known = log_count > 0
        # The network's share of a word's log probability ends at its class; within it, the count decides.
        within = np.where(seen_as < head, 0, log_count - log_mass[np.maximum(seen_as - head, 0)])
        for batch in batches:
            ids, base, inside, sizes, hits, owner, unknown = [], [], [], [], [], [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                text = [*split(value), END]
                own = np.fromiter(map(lookup.__getitem__, text), np.int32, len(text))
                ids.append(seen_as[own])
                base.append(log_count[own].sum())
                inside.append(within[own].sum())
                sizes.append(len(text))
                hits.append(int(known[own].sum()))
                others = np.flatnonzero(own >= rare).tolist()
                owner += [i] * len(others)
                unknown += [text[k] for k in others]
            found = network.score(ids) / np.log(10) + inside
            names = ["doc_id", "word", "n_tokens", "n_known", "base", "score"]
            empty = lambda kind: pa.nulls(len(owner), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.nulls(len(ids), pa.string()), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(found, pa.float64())], names=names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(unknown, pa.string()),
                 empty(pa.int64()), empty(pa.int64()), empty(pa.float64()), empty(pa.float64())], names=names)

    # One row for each document, with a null word, and one for each of its rare words, whose counts are still to come.
    parts = texts.mapInArrow(score, f"doc_id {kind.simpleString()}, word string, n_tokens long, n_known long, base double, score double")
    copies = F.count_if(F.col("word").isNull())
    rare_logs = F.coalesce(F.sum(F.log10(F.col("c") + 1)), F.lit(0.0)) / copies
    return parts.join(counts, "word", "left").groupBy("doc_id").agg(
        F.max("n_tokens").alias("n_tokens"), (F.max("n_known") + F.floor(F.count("c") / copies)).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.max("base") + rare_logs - F.max("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.max("score") + rare_logs).alias("score"))


def train_network(network: Network, learned: DataFrame, vocabulary: dict[str, int], seen_as: np.ndarray, shares: int) -> None:
    """Fit ``network`` on all texts, in ``shares`` tasks at a time. The driver holds one set of weights, and a few while they are added."""
    if not shares:
        return
    context = learned.sparkSession.sparkContext
    words_of = context.broadcast((vocabulary, seen_as))
    small = np.min_scalar_type(int(seen_as.max()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen_as = words_of.value
        lookup = Vocabulary(vocabulary, len(vocabulary))
        for batch in batches:
            ids = [seen_as[np.fromiter(map(lookup.__getitem__, [*split(t), END]), np.int32)].astype(small).tobytes()
                   for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("draw"), pa.array(ids, pa.binary())], names=["draw", "ids"])

    # Texts are dealt once, as numbers of two bytes a word, and read again in every round.
    # However many partitions the shuffle made, no more than ``shares`` sets of weights come back.
    dealt = cut_lineage(learned.select(F.xxhash64("doc_id", "text").alias("draw"), "text").mapInArrow(encode, "draw long, ids binary")
                        .repartition(shares, "draw").sortWithinPartitions("draw", "ids").select("ids")).coalesce(shares)

    end = vocabulary[END]
    for turn in range(ROUNDS):
        start = context.broadcast(network)
        rates = {"rate": RATE * (1 - turn / ROUNDS), "last": RATE * (1 - (turn + 1) / ROUNDS)}

        def train(batches: Iterator[pa.RecordBatch], start=start, rates=rates) -> Iterator[pa.RecordBatch]:
            ids = [np.frombuffer(v, small) for batch in batches for v in batch.column("ids").to_pylist()]
            if ids:
                own, stream = copy.deepcopy(start.value), np.concatenate(ids).astype(np.int32)
                own.fit(stream, end, passes=1, **rates)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(stream)], pa.int64()), pa.array([pickle.dumps(own.p)], pa.binary())], names=["n", "weights"])

        def add(one: tuple, other: tuple) -> tuple:
            return one[0] + other[0], {k: v + other[1][k] for k, v in one[1].items()}

        def weighted(row) -> tuple:
            return row["n"], {k: v.astype(np.float64) * row["n"] for k, v in pickle.loads(row["weights"]).items()}

        n, sums = dealt.mapInArrow(train, "n long, weights binary").rdd.map(weighted).treeReduce(add)
        network.p = {k: (v / n).astype(np.float32) for k, v in sums.items()}


def split(text: str) -> list[str]:
    """Lower-cased words, as ``text.words`` finds them."""
    return [w.decode() for w in text.translate(ASCII_LOWER).encode().split()]
