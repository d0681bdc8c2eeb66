"""CSV files in and out.

Reading never infers types from a sample: every field is read as text (or
with a declared schema), the usual missing-value tokens become NULL, and
columns whose values all parse are promoted to numbers in one statistics job.
Writing keeps white space exactly and quotes with doubled quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.columns import q
from shopsight.operators.cleaning import promote_numeric

# Text read as missing by default: the empty field and the common NA spellings
# used by spreadsheet and dataframe tools.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Encoding names that Java spells differently.
ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf8": "UTF-8"}


def java_encoding(name: str) -> str:
    return ENCODING_ALIASES.get(name.lower(), name)


def csv_scan(spark: SparkSession, path: str | Sequence[str], encoding: str = "latin1",
             schema: T.StructType | str | None = None,
             null_tokens: Sequence[str] = NULL_TOKENS, promote: bool = True,
             multiline: bool = False) -> DataFrame:
    """Read headed CSV files.

    Without ``schema`` every column is read as text, ``null_tokens`` become
    NULL and all-numeric columns are promoted (bigint, else double). With a
    schema the fields take its names and types instead, and text that does not
    fit its type becomes NULL. ``multiline`` allows
    quoted line breaks but stops Spark from splitting a file across tasks.
    """
    reader = (spark.read.option("header", True).option("encoding", java_encoding(encoding))
              .option("escape", '"').option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    tokens = list(null_tokens)
    if schema is not None:
        declared = spark.createDataFrame([], schema).schema
        text = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in declared])).csv(path)
        return text.select(*[F.when(~q(f.name).isin(tokens), q(f.name)).try_cast(f.dataType).alias(f.name) for f in declared])
    raw = reader.option("inferSchema", False).csv(path)
    nulled = raw.select(*[
        F.when(q(c).isin(tokens), F.lit(None).cast("string")).otherwise(q(c)).alias(c)
        for c in raw.columns])
    return promote_numeric(nulled) if promote else nulled


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed UTF-8 CSV parts under ``path``, replacing earlier output."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table as Parquet (default) or CSV, replacing earlier output."""
    if fmt == "csv":
        csv_sink(df, path, mode)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table``."""
    if fmt == "csv":
        return csv_scan(spark, path, encoding="UTF-8")
    return spark.read.parquet(path)
