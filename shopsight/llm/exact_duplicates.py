"""Exact duplicates: group by a 128-bit content hash, keep the smallest id.

Texts count as equal when they agree after every run of ASCII white space is
read as one space. Documents are grouped by the MD5 hash of that text together
with the text itself, so the aggregation compares the bytes of everything that
shares a hash and a collision cannot join two texts. The aggregation combines
on the map side: a text copied a billion times leaves each task as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.text import WHITE_SPACE, documents


def md5_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def label_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           content_hash=md5_hash) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input row.

    ``keep_id`` is the smallest id among equal texts. Null texts are empty
    texts and equal each other. Rows that repeat an id count towards
    ``group_size`` and share its decision. A null id never wins against
    another id; a text that only has null ids keeps them. An empty table gives
    an empty result. Other columns of ``docs`` are ignored.
    """
    plain = documents(docs, doc_id, text).select(
        "doc_id", F.regexp_replace("text", WHITE_SPACE, " ").alias("text"))
    hashed = plain.withColumn("content_hash", content_hash(F.col("text")))
    groups = (hashed.groupBy("content_hash", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # The members find their group by 384 bits of hashes, so texts cross the network once.
    members = hashed.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no equal with a smaller id, each id once.

    Rows without an id cannot be told apart and are left out.
    """
    labels = label_exact_duplicates(docs, doc_id, text)
    kept = labels.where("kept").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(kept, doc_id, "left_semi").dropDuplicates([doc_id])
