"""Document fingerprints as Merkle trees.

The root covers sections, a section covers paragraphs and a paragraph covers
passages of some 30 characters. Equal roots mean equal texts. Where roots
differ, only the branches with different hashes need a look, down to the
paragraphs that were edited. The share of equal passages says how much two
texts have in common.

Sections and passages end where their own content says so, not after a fixed
count, so an insertion changes the nodes around it and leaves the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopsight.llm.text import documents

PARAGRAPH = re.compile(r"[^\n]*\n+|[^\n]+")
PASSAGE = re.compile(r"(?s).{24,200}?[enrst.,;:!?]\s+|.{1,200}")
SHORT = 4  # bytes of a hash that the fingerprint keeps below the root


def fingerprint(text: str) -> str:
    """``root:section(paragraph=passages,...)...`` in hexadecimal; the root has 128 bits.

    An empty text has a root without sections.
    """
    sections: list[tuple[bytes, str]] = []
    hashes, shown = [], []

    def close() -> None:
        whole = xxh3_128_digest(b"".join(hashes))
        sections.append((whole, f"{whole[:SHORT].hex()}({','.join(shown)})"))
        hashes.clear()
        shown.clear()

    for paragraph in PARAGRAPH.findall(text):
        passages = [xxh3_128_digest(p) for p in PASSAGE.findall(paragraph)]
        own = xxh3_128_digest(b"".join(passages))
        hashes.append(own)
        shown.append(f"{own[:SHORT].hex()}={b''.join([p[:SHORT] for p in passages]).hex()}")
        if own[-1] % 4 == 0:
            close()
    if hashes:
        close()
    return xxh3_128_digest(b"".join(h for h, _ in sections)).hex() + ":" + "".join(s for _, s in sections)


def tree(mark: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """A fingerprint's sections, each with its paragraphs as (hash, passages)."""
    sections = [s.split("(") for s in mark.partition(":")[2].split(")")[:-1]]
    return [(own, [tuple(p.split("=")) for p in inside.split(",")]) for own, inside in sections]


def likeness(one: str, other: str) -> float:
    """Shared passages over the mean number of passages: 1 for equal texts, 0 without a common passage."""
    if one[:32] == other[:32]:
        return 1.0
    width = 2 * SHORT
    a, b = (Counter(x[i:i + width] for _, paragraphs in tree(mark) for _, x in paragraphs for i in range(0, len(x), width))
            for mark in (one, other))
    return 2 * sum((a & b).values()) / max(1, a.total() + b.total())


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Positions of the new text's paragraphs that the old text lacks, found through differing branches only."""
    if old[:32] == new[:32]:
        return []
    before = tree(old)
    sections, paragraphs = {own for own, _ in before}, {p for _, inside in before for p, _ in inside}
    out, at = [], 0
    for own, inside in tree(new):
        if own not in sections:
            out += [at + i for i, (p, _) in enumerate(inside) if p not in paragraphs]
        at += len(inside)
    return out


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint), one row per input row; a null text is an empty one."""
    texts = documents(docs, doc_id, text)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.string())],
                names=["doc_id", "fingerprint"])

    return texts.mapInArrow(mark, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the fingerprints react to an edit and to another text.

    Each text's last quarter is replaced by as much from the start of the next
    document (by id; the first follows the last). Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    Null texts are empty, a single document is its own next, and rows without
    an id are left out because they have no place in the order.

    Texts are dealt out by ranges of ids and stream through each task in
    order. Only the first document of a range travels twice, since the range
    before needs it too.
    """
    texts = documents(docs, doc_id, text).where("doc_id is not null")
    spark = texts.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    kind = texts.schema["doc_id"].dataType.simpleString()
    passed = F.filter(F.lit(sorted(set(cuts or []))).cast(f"array<{kind}>"), lambda cut: cut <= F.col("doc_id"))
    dealt = texts.withColumn("range", F.size(passed))
    firsts = sorted((r["range"], r["first"]) for r in dealt.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    # One row per range: where its first document is needed as well.
    needed = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)],
                                   f"doc_id {kind}, range int")
    again = (texts.join(F.broadcast(needed), "doc_id").select("doc_id", "text", "range", F.lit(1).alias("after")))
    ordered = (dealt.select("doc_id", "text", "range", F.lit(0).alias("after")).union(again)
               .repartition("range").sortWithinPartitions("range", "after", "doc_id"))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (range, id, text, fingerprint) of the row before
        for batch in batches:
            out = []
            for row_id, value, part, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "after"))):
                own = fingerprint(value)
                if last and last[0] == part:
                    _, before, old, mark = last
                    keep = len(old) - len(old) // 4
                    edited = old[:keep] + value[:len(old) - keep]
                    new = fingerprint(edited)
                    out.append((before, len(old), sha256(edited.encode()).hexdigest(), mark, new,
                                likeness(mark, new), likeness(mark, own)))
                last = None if after else (part, row_id, value, own)
            columns = list(zip(*out)) or [()] * 7
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    result = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return ordered.mapInArrow(compare, result)
