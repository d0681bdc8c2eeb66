"""Landed CSV order-line feeds: parse, validate, type, quarantine.

Each physical line is parsed with Spark's built-in ``from_csv`` against a
declared all-text schema (no type inference), so quoting rules are the CSV
standard: fields split on commas outside double quotes, and a doubled quote
inside quotes is a literal quote. Validation and typing are column
expressions; nothing leaves the JVM and every file is processed by many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.columns import DECIMAL_TEXT, INTEGER_TEXT

# The 21 order-line columns of a landed file, as its header names them.
HEADER = ("Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
          "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
          "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity",
          "Discount", "Profit")
# Field text that means "no value".
NULL_TOKENS = ("", "NA", "N/A", "null")
INTEGER_FIELDS = ("row_id", "quantity")
DECIMAL_FIELDS = ("sales", "discount", "profit")
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'


def snake_case(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


FIELDS = tuple(snake_case(h) for h in HEADER)
TYPED_COLUMNS = ("file_name", "line_no") + FIELDS
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def _field_count(line: Column) -> Column:
    """Fields in a CSV line: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _nullify(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def classify_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Every physical line with its kind ('header', 'blank', 'record'), the
    parsed fields, a validity flag and, for invalid records, a reason."""
    schema = ", ".join(f"`{f}` string" for f in FIELDS)
    line = F.col(line_col)
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    # Expanding the parsed struct through a generator parses each line once;
    # reading its fields one by one would be rewritten into one parse per field.
    base = lines.select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                        line.alias("line"), _field_count(line).alias("n"),
                        F.inline(F.array(parsed)))
    raw = {f: F.col(f) for f in FIELDS}
    trimmed_header = F.lit(True)
    for f, h in zip(FIELDS, HEADER):
        trimmed_header = trimmed_header & (F.trim(F.coalesce(raw[f], F.lit(""))) == F.lit(h))
    is_header = (F.col("line_no") == 1) | ((F.col("n") == len(FIELDS)) & trimmed_header)
    is_blank = F.col("line") == ""
    kind = F.when(is_header, F.lit("header")).when(is_blank, F.lit("blank")) \
        .otherwise(F.lit("record"))
    value = {f: _nullify(raw[f]) for f in FIELDS}
    no_commas = {f: F.regexp_replace(value[f], ",", "") for f in DECIMAL_FIELDS}
    reason = F.when(F.col("n") != len(FIELDS),
                    F.format_string("expected %d fields, found %d", F.lit(len(FIELDS)),
                                    F.col("n")))
    for f in INTEGER_FIELDS:
        bad = value[f].isNotNull() & ~(value[f].rlike(INTEGER_TEXT)
                                       & value[f].try_cast("bigint").isNotNull())
        reason = reason.when(bad, F.lit(f"{f} is not an integer"))
    for f in DECIMAL_FIELDS:
        bad = no_commas[f].isNotNull() & ~no_commas[f].rlike(DECIMAL_TEXT)
        reason = reason.when(bad, F.lit(f"{f} is not a number"))
    checked = base.select("file_name", "line_no", "line", "n", kind.alias("kind"),
                          *[value[f].alias(f) for f in FIELDS])
    checked = checked.withColumn(
        "reason", F.when(F.col("kind") == "record", reason.otherwise(F.lit(None))))
    typed = {f: (F.regexp_replace(F.col(f), ",", "").try_cast("double") if f in DECIMAL_FIELDS
                 else F.col(f).try_cast("bigint") if f in INTEGER_FIELDS else F.col(f))
             for f in FIELDS}
    return checked.select("file_name", "line_no", "line", "kind", "reason",
                          *[F.when(F.col("reason").isNull(), typed[f]).alias(f) for f in FIELDS])


def parse_feed(lines: DataFrame, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined records) from physical feed lines.

    Records without a value in a ``required`` field are quarantined too.
    """
    return split_records(classify_lines(lines), required)


def split_records(classified: DataFrame, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined records) from lines that ``classify_lines`` has parsed."""
    records = classified.where(F.col("kind") == "record")
    for f in required:
        records = records.withColumn("reason", F.when(F.col("reason").isNull() & F.col(f).isNull(), F.lit(f"{f} is missing"))
                                     .otherwise(F.col("reason")))
    typed = records.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantine = records.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return typed, quarantine


def ingest_feed(spark: SparkSession, lines: DataFrame, output_folder: str) -> dict[str, str]:
    """Batch ingest: write the typed table and the quarantine, replacing any
    earlier output so that a rerun never duplicates rows."""
    typed, quarantine = parse_feed(lines)
    out = output_folder.rstrip("/")
    paths = {"typed": f"{out}/order_lines", "quarantine": f"{out}/quarantine"}
    typed.write.mode("overwrite").parquet(paths["typed"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths
