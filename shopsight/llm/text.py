"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII white space separate words in every operator of this package.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Just (doc_id, text), a null text read as empty.

    Selecting by position of meaning keeps every other column, whatever its
    name, out of the way of the operators' own columns.
    """
    # Without a needless alias, Spark sees that two uses of the same texts can share a shuffle.
    key = F.col(doc_id) if doc_id == "doc_id" else F.col(doc_id).alias("doc_id")
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; letters outside ASCII stay as they are."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")
