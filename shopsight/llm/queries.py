"""Corpus reports: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.collocations import collocations
from shopsight.llm.exact_duplicates import label_exact_duplicates
from shopsight.llm.language_model import score_likelihood
from shopsight.llm.merkle import fingerprint_edits
from shopsight.llm.mixing import mix
from shopsight.llm.near_duplicates import label_near_duplicates
from shopsight.llm.packing import pack, tokenize_pieces
from shopsight.llm.repeated_text import remove_repeats
from shopsight.llm.token_counts import count_tokens
from shopsight.llm.toxicity import fit_toxicity, score_toxicity
from shopsight.llm.web_archives import assemble_captures, read_archives, write_archives
from shopsight.session import cut_lineage, run_folder

#: Languages by weight below each domain; those not named weigh 1.
MIXTURE = {("prose",): 9.0, ("tables",): 1.0, ("prose", "en"): 5.0, ("prose", "de"): 2.0, ("prose", "fr"): 2.0}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents, how often and how much of them make a corpus of half the tokens by weight.

    Domains are told apart by whether a text holds table rows; below them come
    languages, then sources, which weigh the same. A source may repeat up to
    four times.
    """
    domain = F.when(F.contains(F.col("text"), F.lit(" | ")), "tables").otherwise("prose")
    mixed = mix(table(spark, folder, "documents"), [domain, F.col("lang"), F.col("source")], MIXTURE, 0.5, epochs=4)
    names = [F.col("path")[i].alias(n) for i, n in enumerate(("domain", "lang", "source"))]
    return mixed.select("doc_id", *names, "epoch", "n_tokens", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096 tokens."""
    return pack(tokenize_pieces(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fifth of the labels is held out to judge the scores by."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return label_near_duplicates(table(spark, folder, "documents"), shingle=2, percent=80)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one seventh is held out from the model."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_likelihood(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they react to an edit of its last quarter."""
    return fingerprint_edits(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text but for white space."""
    return label_exact_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in web archives that are written from the pages table and read back."""
    archives = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    captures = assemble_captures(cut_lineage(read_archives(spark, archives).drop("payload")))
    page_id = F.regexp_extract(F.col("notes")[0]["headers"], r"page-id: (\d+)", 1)
    # A response refers to itself here, since rows without a key would all meet in one task.
    captures = captures.select(F.when(page_id != "", page_id).cast("long").alias("page_id"), "answer.*").withColumn(
        "source", F.coalesce("refers_to", "record_id"))
    referred = captures.where("type = 'response'").select(F.col("record_id").alias("source"), F.col("page_id").alias("first_id"))
    return captures.join(referred, "source", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("first_id")).alias("refers_to"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(table(spark, folder, "documents"))
