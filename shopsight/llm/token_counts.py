"""Token counts of whole texts under a byte-level BPE tokenizer.

A byte-level BPE starts a new pre-token at every space that follows another
character than a space, so a text's count is the sum over its space-led
pieces. Counts come from two tiers, both on the map side: a broadcast table of
the corpus' frequent pieces and, for the others, a cache in each worker that
encodes a piece when it first appears. Pieces are never shuffled; only
fixed-size sketches of their frequencies are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.text import documents
from shopsight.llm.token_cache import Remembered, kept, load_tokenizer, read_tokenizer

#: A space after another character than white space always starts a pre-token.
PIECE_START = re.compile(r"(?<=[^\s\x1c-\x1f]) ")


def frequent_pieces(texts: DataFrame, most: int = 8_192) -> list[str]:
    """Up to ``most`` of the most frequent space-separated pieces of all texts.

    Heavy-hitter sketches of a fixed size are merged in two steps, so no task
    receives more than a few hundred of them at a time.
    """
    sketch = F.expr(f"approx_top_k_accumulate(piece, {2 * most})").alias("sketch")
    pieces = texts.select(F.explode(F.split("text", " ")).alias("piece")).where("piece <> ''")
    partial = pieces.groupBy((F.spark_partition_id() % 512).alias("part")).agg(sketch).select("sketch")
    # Sketches cannot be merged out of nothing, so an empty piece stands in for an empty corpus.
    nothing = texts.sparkSession.range(1).select(F.lit("").alias("piece")).agg(sketch)
    # Grouped by a constant, since a partition without sketches could not join in a plain total.
    row = partial.union(nothing).groupBy(F.lit(0).alias("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {2 * most}), {most})").alias("frequent")).first()
    return [x["item"] for x in row["frequent"] if x["item"]]


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per input row.

    Counts equal the tokenizer's own for the whole text, without added
    begin/end tokens, truncation or padding; special strings inside a text
    count as the library reads them. Null and empty texts have 0 tokens. The
    tokenizer must be a byte-level BPE without a prefix space and without
    added tokens that contain a space.
    """
    texts = documents(docs, doc_id, text)
    definition = read_tokenizer(tokenizer_path)
    tokenizer = load_tokenizer(definition)
    frequent = frequent_pieces(texts)
    table = dict(zip(frequent, (len(x) for x in tokenizer.encode_batch([" " + x for x in frequent],
                                                                       add_special_tokens=False))))
    shared = texts.sparkSession.sparkContext.broadcast((definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table = shared.value
        tokenizer = load_tokenizer(definition)

        def lengths(pieces: list[str]) -> list[int]:
            return [len(x) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        known = kept(("counts", definition), lambda: Remembered(lambda pieces: lengths([" " + x for x in pieces]), table))
        for batch in batches:
            counts = []
            for value in batch.column("text").to_pylist():
                first, *rest = PIECE_START.split(value)
                known.learn(rest)
                counts.append(sum(map(known.__getitem__, rest)) + (lengths([first])[0] if first else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return (sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
