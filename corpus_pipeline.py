"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, reads them from
Parquet and returns what goes on. The last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.exact_duplicates import drop_exact_duplicates
from shopsight.llm.mixing import first_tokens, mix
from shopsight.llm.near_duplicates import drop_near_duplicates
from shopsight.llm.packing import pack, tokenize_pieces
from shopsight.llm.queries import table, tokenizer
from shopsight.llm.toxicity import fit_toxicity, score_toxicity
from shopsight.session import run_folder

#: Share of the clean corpus that the mixture uses, and the languages' weights; sources weigh the same.
SHARE = 0.9
WEIGHTS = {("en",): 5.0, ("de",): 2.0, ("fr",): 2.0}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic. Rows without an id are left out."""
    toxic = score_toxicity(docs, fit_toxicity(docs, table(spark, sf_dir, "labels"))).where("predicted = 1").select("doc_id")
    return docs.where("doc_id is not null").join(toxic, "doc_id", "left_anti")


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Languages and sources by weight. Nothing repeats, since copies were just removed.

    A source's last document may be cut, and ``n_chars`` then follows the text.
    """
    chosen = mix(docs, [F.col("lang"), F.col("source")], WEIGHTS, SHARE).select("doc_id", "n_tokens", "taken")
    # Documents travel as one column each, so that none of theirs can be mistaken for the mixture's.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(chosen, "doc_id")
    cut = F.col("taken") < F.col("n_tokens")
    text = F.when(cut, first_tokens(F.col("row.text"), F.col("taken"))).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(cut, F.char_length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096 tokens."""
    return pack(tokenize_pieces(docs, tokenizer("word_bpe_49k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared work folder."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
