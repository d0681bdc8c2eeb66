"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day-first date forms accepted in order-date text, tried in this order.
DATE_FORMATS = ("d/M/yyyy", "d-M-yyyy", "yyyy-MM-dd")
# Whole-text shapes of those forms; the pattern parser then checks the calendar.
DATE_SHAPES = {
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}
# A plain integer: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def q(name: str) -> Column:
    """Column reference that tolerates spaces and punctuation in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def nan_to_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """NaN becomes NULL so that aggregates skip it and comparisons fail on it."""
    col = q(c) if isinstance(c, str) else c
    if dtype is not None and not isinstance(dtype, FLOATING_TYPES):
        return col
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def clean_measure(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into NULL."""
    dtype = df.schema[name].dataType
    return nan_to_null(q(name), dtype).cast("double")


def parse_day_first(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse date text written day first; NULL when no accepted form matches whole.

    Date and timestamp columns pass through as dates.
    """
    col = q(c) if isinstance(c, str) else c
    attempts = []
    for fmt in formats:
        shape = DATE_SHAPES.get(fmt)
        parsed = F.try_to_date(col, fmt)
        attempts.append(F.when(col.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def parse_date_column(df: DataFrame, name: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return q(name).cast("date")
    return parse_day_first(q(name), formats)


def coerce_double(c: Column | str) -> Column:
    """Per-value numeric cast that never fails: number text (surrounding white
    space allowed) becomes a double, anything else NULL."""
    col = q(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def blank_to_zero(c: Column | str) -> Column:
    """Exactly one space means zero; other text must be a number (strict cast)."""
    col = q(c) if isinstance(c, str) else c
    return F.when(col == F.lit(" "), F.lit("0")).otherwise(col).cast("double")


def yes_no_flag(c: Column | str) -> Column:
    """'Yes' -> 1, 'No' -> 0, anything else (NULL included) -> NULL; exact match."""
    col = q(c) if isinstance(c, str) else c
    return (F.when(col == F.lit("Yes"), F.lit(1))
            .when(col == F.lit("No"), F.lit(0))
            .cast("bigint"))


def label_flag(c: Column | str, positive: str = "Yes") -> Column:
    """1 when the label equals ``positive`` exactly, else 0; never NULL."""
    col = q(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(positive)).cast("int")


def strip_commas(c: Column | str) -> Column:
    col = q(c) if isinstance(c, str) else c
    return F.translate(col, ",", "")


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def argmax_key(key: Column, measure: Column) -> Column:
    """Aggregate: the key with the largest measure, the smallest key on ties.

    Rows with a NULL key or NULL measure are ignored; no rows gives NULL.
    """
    cand = F.when(key.isNotNull() & measure.isNotNull(),
                  F.struct((-measure).alias("m"), key.alias("k")))
    return F.min(cand)["k"]


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, with ``zero`` (default 0.0) when the denominator is 0 or NULL."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if zero is None else F.coalesce(ratio, F.lit(zero))
