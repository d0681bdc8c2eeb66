"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier,
in a document with a smaller id or further up in the same one. Such strings are
found with a suffix array that is built one bucket of suffixes at a time.

A bucket holds the suffixes whose first ``LENGTH`` bytes have the same smallest
``GRAM``-byte hash. Neighbouring suffixes mostly share it, so stretches of text
travel instead of single suffixes, and only buckets in which that gram occurs
twice travel at all. Within a task, suffixes are ranked on a difference cover
(two of three positions) by doubling the compared length; any two suffixes then
reach covered positions within two bytes, where the ranks settle how the rest
compares. Memory is bounded by the text that a task sorts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopsight.llm.text import documents

LENGTH = 100
GRAM = 24
#: Bytes that a task hashes or sorts at a time.
CHUNK = 4_000_000
#: Stretches of one bucket that are sorted together; a larger bucket is sorted in shares first.
BUCKET = 20_000


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Where runs of suffixes share their smallest gram: (text, start, suffixes, gram) and all (text, gram) picks.

    A pick is a position whose gram is the smallest of some suffix, so a gram
    with two picks, in whatever texts, is one that suffixes may share.
    """
    data = np.frombuffer(b"".join(texts) + bytes(GRAM + 8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    size = int(ends[-1]) if len(ends) else 0
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.int64),) * 2
    word = np.lib.stride_tricks.as_strided(data, (size + GRAM, 8), (1, 1)).copy().view(np.uint64).ravel()
    grams = word[:size] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, GRAM, 8):
        grams ^= grams >> np.uint64(32)
        grams = (grams + word[at:at + size]) * np.uint64(0xC2B2AE3D27D4EB4F)
    grams ^= grams >> np.uint64(29)
    owner = np.repeat(np.arange(len(texts)), sizes)
    least = sliding(grams[:size - GRAM + 1], LENGTH - GRAM + 1, np.minimum)
    count = len(least)
    whole = np.arange(count) + LENGTH <= ends[owner[:count]]
    picked = np.concatenate((np.zeros(LENGTH - GRAM, np.uint64), np.where(whole, least, 0), np.zeros(LENGTH - GRAM, np.uint64)))
    picks = np.flatnonzero(sliding(picked, LENGTH - GRAM + 1, np.maximum) == grams[:size - GRAM + 1])
    change = np.ones(count, bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:count] != owner[:count - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    length = np.diff(np.append(first, count))
    first, length = first[whole[first]], length[whole[first]]
    return (owner[first], first - (ends - sizes)[owner[first]], length, least[first].view(np.int64),
            owner[picks], grams[picks].view(np.int64))


def sliding(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """The best value in each window, by doubling the window."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = better(values[:-step], values[step:])
        done += step
    return values


def repeated(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which suffixes of at least LENGTH bytes start with LENGTH bytes that start earlier in the list."""
    first: dict[bytes, int] = {}
    fresh = [first.setdefault(t, i) == i for i, t in enumerate(texts)]
    own = [t for t, new in zip(texts, fresh) if new]
    found = iter(earlier(own))
    return [next(found) if new else np.ones(len(t) - LENGTH + 1, bool) for t, new in zip(texts, fresh)]


def earlier(texts: list[bytes]) -> list[np.ndarray]:
    """As ``repeated``, for texts that differ."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    size = int(sizes.sum())
    data = np.frombuffer(b"".join(texts) + bytes(128), np.uint8)
    cover = np.flatnonzero(np.arange(size) % 3 < 2)
    word = np.lib.stride_tricks.as_strided(data, (size, 8), (1, 1))[cover].copy().view(">u8").ravel().astype(np.uint64)
    rank = np.zeros(size + 128, np.int64)
    rank[cover] = np.unique(word, return_inverse=True)[1]
    left = (np.repeat(starts + sizes, sizes) - np.arange(size))[cover]
    for step in (6, 12, 24, 48):  # 8 bytes compared so far, then 14, 26, 50 and 98; steps keep to the cover
        those = cover[left >= 2 * step + 2]
        rank[those] = np.unique(rank[those] << 32 | rank[those + step], return_inverse=True)[1]
    suffixes = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    seen = np.zeros(size, bool)
    for ahead in range(3):
        those = suffixes[(suffixes + ahead) % 3 < 2]
        key = rank[those + ahead] << 16
        for shift, at in zip((8, 0), [0, 1][:ahead] + [98 + ahead, 99][:2 - ahead]):
            key |= data[those + at].astype(np.int64) << shift
        order = np.argsort(key, kind="stable")
        again = key[order[1:]] == key[order[:-1]]
        seen[those[order[1:][again]]] = True
    return [seen[a:a + n] for a, n in zip(starts, counts)]


def spans(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The batch's texts in groups of about CHUNK bytes, each with the position of its first."""
    group, size, at = [], 0, 0
    for i, text in enumerate(batch.column("text").to_pylist()):
        group.append(text.encode())
        size += len(group[-1])
        if size >= CHUNK:
            yield at, group
            group, size, at = [], 0, i + 1
    if group:
        yield at, group


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per input row.

    ``kept`` holds the remaining bytes in order, which may begin or end inside
    a character. Null texts are empty. Rows that repeat an id count as one
    document; rows without an id have no place in the order and stay whole.
    """
    everything = documents(docs, doc_id, text)
    texts = everything.where("doc_id is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch):
                *_, owner, gram = stretches(group)
                order = np.lexsort((gram, owner))
                owner, gram = owner[order], gram[order]
                new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1]))[:len(owner)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner[new] + at)), pa.array(gram[new]),
                     pa.array(np.diff(np.append(new, len(owner))).astype(np.int32))], names=["doc_id", "gram", "times"])

    picks = texts.mapInArrow(pick, f"doc_id {kind}, gram long, times int")
    shared = (picks.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1")
              .select("gram", F.ceil(F.col("times") / BUCKET).cast("int").alias("shares")))
    # A document's list is no longer than its text.
    lists = picks.select("doc_id", "gram").join(shared, "gram").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "shares")).alias("grams"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch):
                owner, start, length, gram, *_ = stretches(group)
                lists = batch.column("grams").slice(at, len(group))
                listed = lists.flatten()
                wanted, shares = (np.asarray(listed.field(i)) for i in (0, 1))
                holder = np.repeat(np.arange(len(group)), np.asarray(lists.value_lengths()))
                # Both sides by (text, gram): keep the stretches that are listed.
                both = np.zeros(len(wanted) + len(gram), [("owner", np.int64), ("gram", np.int64)])
                both["owner"], both["gram"] = np.append(holder, owner), np.append(wanted, gram)
                ids = np.unique(both["owner"] * np.int64(0x9E3779B97F4A7C1) ^ both["gram"], return_inverse=True)[1]
                share = np.zeros(len(ids) + 1, np.int32)
                share[ids[:len(wanted)]] = shares
                share = share[ids[len(wanted):]]
                keep = np.flatnonzero(share)
                cut = [group[o][s:s + n + LENGTH - 1] for o, s, n in zip(owner[keep].tolist(), start[keep].tolist(), length[keep].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner[keep] + at)), pa.array(gram[keep]), pa.array(share[keep]),
                     pa.array(start[keep]), pa.array(start[keep]), pa.array(cut, pa.binary())], names=names)

    def sort(final: bool):
        """Marks repeats within each bucket, or share of one.

        What a share leaves unmarked goes on to the last round as single strings, each
        a bucket of its own, which holds no more copies than there were shares.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size, last = [], 0, None
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in names)):
                    if row[5] is None:
                        held.append(row)
                        continue
                    if size >= CHUNK and (row[1], row[4]) != last:
                        yield from emit(held)
                        held, size = [], 0
                    held.append(row)
                    size, last = size + len(row[5]), (row[1], row[4])
            if held:
                yield from emit(held)

        def pack(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        def emit(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            out = [r for r in rows if r[5] is None]
            rows = sorted((r for r in rows if r[5] is not None), key=lambda r: (r[0], r[3]))
            # A row that comes twice, because its document does, is no repeat of itself.
            rows = [r for i, r in enumerate(rows) if not i or (r[0], r[3]) != (rows[i - 1][0], rows[i - 1][3])]
            for (row_id, _, shares, start, _, part), flags in zip(rows, repeated([r[5] for r in rows]) if rows else []):
                out += [(row_id, 0, 0, start + a, start + b + LENGTH - 1, None) for a, b in spans(flags)]
                if shares > 1 and not final:
                    for a in np.flatnonzero(~flags).tolist():
                        string = part[a:a + LENGTH]
                        key = int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)
                        out.append((row_id, key, shares, start + a, 0, string))
                if len(out) >= 20_000:
                    yield pack(out)
                    out = []
            yield pack(out)

        return run

    names = ["doc_id", "gram", "shares", "start", "stop", "part"]
    result = f"doc_id {kind}, gram long, shares int, start long, stop long, part binary"
    kinds = [to_arrow_type(texts.schema["doc_id"].dataType), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares"))
    once = (texts.join(lists, "doc_id").mapInArrow(send, result)
            .withColumn("stop", share.cast("long")).repartition("gram", "stop").sortWithinPartitions("gram", "stop")
            .mapInArrow(sort(False), result))
    # Marks go anywhere; equal strings that are left of a bucket's shares come together.
    meet = F.when(F.col("part").isNull(), F.xxhash64("doc_id")).otherwise(F.col("gram"))
    marks = (once.repartition(meet).sortWithinPartitions("gram")
             .mapInArrow(sort(True), result))
    removed = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("removed"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, cuts in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                value = value.encode()
                kept, at, runs = [], 0, 0
                for start, stop in sorted((c["start"], c["stop"]) for c in cuts or []):
                    if start > at or not runs:
                        kept.append(value[at:start])
                        runs += 1
                    at = max(at, stop)
                kept = b"".join([*kept, value[at:]])
                rows.append((len(value), len(value) - len(kept), runs, kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = everything.where("doc_id is null").withColumn("removed", F.lit(None).cast("array<struct<start: bigint, stop: bigint>>"))
    return texts.join(removed, "doc_id", "left").unionByName(whole).mapInArrow(
        clean, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
