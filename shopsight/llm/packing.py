"""Packing documents into sequences of a fixed number of tokens.

Documents are tokenized, closed with an end token and cut only where they are
longer than a sequence. Which lengths share a sequence is then decided on the
histogram of lengths alone, which has at most ``capacity`` entries however many
documents there are:

1. Long pieces are sorted into groups of equal cardinality and rounded up to
   the longest of their group, which leaves a few sizes.
2. Column generation finds how often to use each configuration of those sizes.
3. Actual lengths take the places of the rounded ones.
4. Short pieces, and the long ones left over by rounding, go best-fit into the
   gaps, longest first.

The resulting plan gives the n-th piece of each length its place. Pieces get
their numbers in parallel, so no task or driver ever lists them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsight.llm.text import documents
from shopsight.llm.token_cache import Remembered, kept, load_tokenizer, read_tokenizer
from shopsight.session import cut_lineage

ROWS_PER_TASK = 1_000_000


class Slot(NamedTuple):
    """``items`` pieces of one length, from the ``first_rank``-th on, ``each`` to a sequence."""

    length: int
    first_rank: int
    items: int
    first_sequence: int
    each: int
    start_at: int


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                    doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's ids in pieces of ``capacity``.

    ``ids`` are little-endian unsigned 32-bit numbers. Null and empty texts
    consist of the end token alone. The tokenizer must drop white space, so
    that a text's ids are those of its words.
    """
    texts = documents(docs, doc_id, text)
    shared = texts.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)

        def encode(words: list[bytes]) -> list[bytes]:
            found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]

        known = kept(("ids", shared.value), lambda: Remembered(encode))
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column("text").to_pylist()):
                words = value.encode().split()
                known.learn(words)
                ids = b"".join(map(known.__getitem__, words)) + end
                rows += [(row, at // width, at // 4, part, zlib.crc32(part))
                         for at in range(0, len(ids), width) for part in [ids[at:at + width]]]
            row, piece, start, ids, crc = zip(*rows) if rows else ((),) * 5
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array(crc, pa.int64())] + [pa.array(ids, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                            + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset, so that no sequence exceeds ``capacity``.

    ``pieces`` needs a column ``length`` between 1 and ``capacity`` and columns
    doc_id and piece, whose repetition does no harm: each row gets a place of
    its own. Offsets within a sequence are gapless from 0.
    """
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan(counts, capacity)
    spark = pieces.sparkSession
    # A length that many pieces share is numbered by several tasks; each starts where the one before ends.
    tasks = 1 + max(counts.values(), default=0) // ROWS_PER_TASK
    share = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(tasks)).alias("share")
    dealt = pieces.select("*", share)
    sizes = dealt.groupBy("length", "share").count()
    before = F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (dealt.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1)
        .join(sizes.select("length", "share", before.alias("before")), ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before")))
    places = spark.createDataFrame(
        slots, "length long, first_rank long, items long, first_sequence long, each long, start_at long")
    nth = F.col("rank") - F.col("first_rank")
    # The plan is bounded by the capacity, not by the data.
    return ranked.join(F.broadcast(places), ["length"]).where(
        nth.between(0, F.col("items") - 1)).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("start_at") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))


def plan(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Places for ``counts[length]`` pieces of each length in as few sequences as the scheme finds.

    More sizes waste less on rounding but leave more pieces over, so a few
    numbers of sizes are tried until the sequences are as full as can be.
    """
    best, fewest = [], float("inf")
    for sizes in (12, 24, 60, 150):
        slots = plan_sizes(counts, capacity, sizes)
        used = max((s.first_sequence + -(-s.items // s.each) for s in slots), default=0)
        if used < fewest:
            best, fewest = slots, used
        if fewest <= -(-sum(x * n for x, n in counts.items()) // capacity):
            break
    return best


def plan_sizes(counts: dict[int, int], capacity: int, sizes: int) -> list[Slot]:
    """The scheme with a given number of sizes."""
    taken: dict[int, int] = defaultdict(int)
    slots: list[Slot] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    opened = 0

    def put(length: int, items: int, sequence: int, each: int, start: int) -> None:
        slots.append(Slot(length, taken[length], items, sequence, each, start))
        taken[length] += items

    # The few sizes: pieces above an eighth of a sequence, in groups of equal cardinality.
    large = sorted((x for x in counts if x > capacity // 8), reverse=True)
    share = -(-sum(counts[x] for x in large) // sizes) or 1
    groups: list[list[list[int]]] = []  # each: [length, pieces left], longest first
    room = 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = share
            n = min(left, room)
            groups[-1].append([length, n])
            left, room = left - n, room - n
    rounded = [g[0][0] for g in groups]

    for used, times in configurations(rounded, [sum(n for _, n in g) for g in groups], capacity):
        places = [g for g, n in enumerate(used) for _ in range(n)]
        drawn = [draw(groups[g], times) for g in places]
        while drawn[0]:  # stretches over which every place holds one length
            n = min(runs[0][1] for runs in drawn)
            at = 0
            for runs in drawn:
                put(runs[0][0], n, opened, 1, at)
                at += runs[0][0]
                runs[0][1] -= n
                if not runs[0][1]:
                    runs.pop(0)
            gaps[capacity - at].append((opened, n))
            opened += n

    rest = {x: n for x, n in counts.items() if x <= capacity // 8}
    for group in groups:
        for length, n in group:
            rest[length] = rest.get(length, 0) + n
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            free = min((x for x, bins in gaps.items() if x >= length and bins), default=0)
            if not free:
                free = capacity
                n = -(-left // (capacity // length))
                gaps[free].append((opened, n))
                opened += n
            first, n = gaps[free].pop()
            each = free // length
            full = min(n, left // each)
            if full:
                put(length, full * each, first, each, capacity - free)
                gaps[free - each * length].append((first, full))
                left -= full * each
            if full < n:
                if left and left < each:
                    put(length, left, first + full, left, capacity - free)
                    gaps[free - left * length].append((first + full, 1))
                    left, full = 0, full + 1
                if full < n:
                    gaps[free].append((first + full, n - full))
    return slots


def draw(group: list[list[int]], n: int) -> list[list[int]]:
    """Take ``n`` pieces from the group's longest on, as [length, pieces] runs."""
    out = []
    while n:
        take = min(n, group[0][1])
        out.append([group[0][0], take])
        n -= take
        group[0][1] -= take
        if not group[0][1]:
            group.pop(0)
    return out


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Configurations of ``sizes`` with how often to use each, never above ``demand``.

    Solves the linear relaxation by column generation: the basis starts with
    one size per configuration; a knapsack over the dual prices finds the
    configuration to enter. Fractions are rounded down.
    """
    if not sizes:
        return []
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    wanted = np.array(demand, float)
    for _ in range(60 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = np.array(best_fill(sizes, prices, capacity), float)
        if prices @ column <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    times = np.floor(np.linalg.solve(basis, wanted) + 1e-6)
    left, out = list(demand), []
    for column, n in zip(basis.T.round().astype(int).tolist(), times.astype(int).tolist()):
        n = min([n, *(left[i] // a for i, a in enumerate(column) if a)])
        if n > 0:
            out.append((column, n))
            left = [x - n * a for x, a in zip(left, column)]
    return out


def best_fill(sizes: list[int], prices: np.ndarray, capacity: int) -> list[int]:
    """How many of each size to put in one sequence for the highest total price."""
    value, steps = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        best, choice = value.copy(), np.full(capacity + 1, -1)
        for i, (size, price) in enumerate(zip(sizes, prices)):
            better = value[:-size] + price > best[size:] + 1e-12
            best[size:][better] = value[:-size][better] + price
            choice[size:][better] = i
        value = best
        steps.append(choice)
    out, at = [0] * len(sizes), capacity
    for choice in reversed(steps):
        if choice[at] >= 0:
            out[choice[at]] += 1
            at -= sizes[choice[at]]
    return out
