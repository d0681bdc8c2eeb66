"""Cleaning operators for exported business tables.

Value-dependent steps (which columns hold gaps, which text columns are Yes/No
flags, which parse as numbers, the fill values) are decided by one statistics
job whose result is bounded by the number of columns; the rows themselves are
then rewritten by a single ``select``, so the whole table is read at most a
few times and never gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import columns as C
from shopsight.functions.stats import exact_medians, exact_modes, null_counts


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space around column names (not values); refuse collisions."""
    stripped = [name.strip() for name in df.columns]
    if len(set(stripped)) != len(stripped):
        raise ValueError(f"column names collide after trimming: {stripped}")
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def strip_commas(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Delete every comma from every string column (or the listed ones).

    Nothing else changes: no trimming, no casts, NULL stays NULL.
    """
    targets = set(columns) if columns is not None else set(C.string_columns(df))
    return df.select(*[
        C.strip_commas(C.q(f.name)).alias(f.name)
        if f.name in targets and C.is_string(f.dataType) else C.q(f.name)
        for f in df.schema.fields])


def _float_nan_to_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    names = set(names)
    return df.select(*[
        C.nan_to_null(C.q(f.name), f.dataType).alias(f.name)
        if f.name in names and isinstance(f.dataType, C.FLOATING_TYPES) else C.q(f.name)
        for f in df.schema.fields])


def impute_median(df: DataFrame, columns: Sequence[str] | None = None,
                  to_double: bool | Sequence[str] = "gaps",
                  gaps: dict[str, int] | None = None) -> DataFrame:
    """Fill NULL (and NaN) in numeric columns with each column's exact median.

    ``to_double``: ``"gaps"`` widens an integer column to double only when it
    has gaps (the median may be fractional), ``True`` widens every listed
    column, ``False`` never. A column with no value at all stays NULL.
    """
    columns = list(columns) if columns is not None else C.numeric_columns(df)
    df = _float_nan_to_null(df, columns)
    gaps = gaps if gaps is not None else null_counts(df, columns)
    need = [c for c in columns if gaps[c] > 0]
    medians = exact_medians(df, need)
    out = []
    for f in df.schema.fields:
        col = C.q(f.name)
        if f.name in columns:
            widen = (to_double is True
                     or (to_double == "gaps" and gaps[f.name] > 0)
                     or (isinstance(f.dataType, C.FLOATING_TYPES)))
            if f.name in medians and medians[f.name] is not None:
                col = F.coalesce(col.cast("double"), F.lit(float(medians[f.name])))
            elif widen:
                col = col.cast("double")
        out.append(col.alias(f.name))
    return df.select(*out)


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None,
                gaps: dict[str, int] | None = None) -> DataFrame:
    """Fill NULL in non-numeric columns with each column's most frequent value
    (exact text; smallest in code-point order on ties). A column with no value
    at all stays NULL."""
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if not C.is_numeric(f.dataType)]
    gaps = gaps if gaps is not None else null_counts(df, columns, nan_as_null=False)
    need = [c for c in columns if gaps[c] > 0]
    modes = exact_modes(df, need)
    out = []
    for f in df.schema.fields:
        col = C.q(f.name)
        if modes.get(f.name) is not None:
            col = F.coalesce(col, F.lit(modes[f.name]).cast(f.dataType))
        out.append(col.alias(f.name))
    return df.select(*out)


def basic_cleaning(df: DataFrame) -> DataFrame:
    """Generic cleaning for any business table: trim header names, delete
    commas in text, fill numeric gaps with exact medians (integer columns with
    gaps become double) and all other gaps with modes taken after the comma
    removal. Every row is kept."""
    df = strip_commas(strip_column_names(df))
    numeric = C.numeric_columns(df)
    other = [c for c in df.columns if c not in numeric]
    gaps = null_counts(df)  # one pass for every column (NaN counts in float columns)
    return impute_mode(impute_median(df, numeric, gaps=gaps), other, gaps=gaps)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present; ignore the others."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def blank_to_zero(df: DataFrame, column: str = "total_charges") -> DataFrame:
    """Text that is exactly one space becomes 0.0; other text is cast strictly
    (non-numeric text fails the job). An already numeric column is cast to
    double."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    expr = C.q(column).cast("double") if C.is_numeric(dtype) else C.blank_to_zero(column)
    return df.withColumn(column, expr)


def yes_no_columns(df: DataFrame, only_binary: bool = False) -> list[str]:
    """String columns with at least one exact 'Yes' or 'No' value.

    With ``only_binary`` a column qualifies only when every non-null value is
    'Yes' or 'No'.
    """
    names = C.string_columns(df)
    if not names:
        return []
    aggs = []
    for name in names:
        hit = C.q(name).isin("Yes", "No")
        if only_binary:
            aggs.append((F.bool_or(hit) & F.bool_and(hit | C.q(name).isNull())).alias(name))
        else:
            aggs.append(F.bool_or(hit).alias(name))
    row = df.agg(*aggs).first()
    return [n for n in names if row[n]]


def encode_yes_no(df: DataFrame, columns: Sequence[str] | None = None,
                  only_binary: bool = False) -> DataFrame:
    """Turn Yes/No text columns into 1/0 bigint flags; every other value,
    including NULL and other spellings, becomes NULL."""
    targets = set(columns if columns is not None else yes_no_columns(df, only_binary))
    return df.select(*[
        C.yes_no_flag(C.q(n)).alias(n) if n in targets else C.q(n) for n in df.columns])


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULL in the listed columns with a literal (columns absent are skipped)."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def numeric_text_columns(df: DataFrame) -> dict[str, str]:
    """For each string column whose non-null values all parse, the type to
    promote it to: 'bigint' when all are plain 64-bit integers, else 'double'
    when all are decimal numbers. All-null columns are not promoted."""
    names = C.string_columns(df)
    if not names:
        return {}
    aggs = []
    for name in names:
        col = C.q(name)
        is_int = col.rlike(C.INTEGER_TEXT) & col.try_cast("bigint").isNotNull()
        is_dec = col.rlike(C.DECIMAL_TEXT) & col.try_cast("double").isNotNull()
        aggs += [F.count(col).alias(name + "__n"),
                 F.count_if(is_int).alias(name + "__i"),
                 F.count_if(is_dec).alias(name + "__d")]
    row = df.agg(*aggs).first()
    found = {}
    for name in names:
        n, i, d = row[name + "__n"], row[name + "__i"], row[name + "__d"]
        if n > 0 and i == n:
            found[name] = "bigint"
        elif n > 0 and d == n:
            found[name] = "double"
    return found


def promote_numeric(df: DataFrame) -> DataFrame:
    """Make a text column numeric only when every non-null value parses."""
    kinds = numeric_text_columns(df)
    return df.select(*[
        C.q(n).cast(kinds[n]).alias(n) if n in kinds else C.q(n) for n in df.columns])


def clean_churn(df: DataFrame, lat_long: str = "lat_long", charges: str = "total_charges",
                reason: str = "churn_reason", unknown: str = "Unknown") -> DataFrame:
    """Churn-export cleaning: trim header names, drop the combined lat/long
    text, blank charges to 0, Yes/No columns to flags, missing reasons to
    ``unknown``, then promote all-numeric text columns. No median or mode fill."""
    df = strip_column_names(df)
    df = drop_columns(df, [lat_long])
    df = blank_to_zero(df, charges)
    df = encode_yes_no(df)
    df = fill_constant(df, {reason: unknown})
    return promote_numeric(df)


def coerce_numeric(df: DataFrame, column: str, to: str = "double") -> DataFrame:
    """Per-value cast that never fails: unparseable text becomes NULL."""
    dtype = df.schema[column].dataType
    expr = C.q(column).cast(to) if C.is_numeric(dtype) else C.coerce_double(column).cast(to)
    return df.withColumn(column, expr)


def parse_order_date(df: DataFrame, column: str = "order_date", keep_text: bool = False,
                     formats: Sequence[str] = C.DATE_FORMATS) -> DataFrame:
    """Parse day-first date text into a date and drop rows that do not parse."""
    parsed = C.parse_date_column(df, column, formats)
    if keep_text:
        return df.withColumn("_parsed", parsed).where(F.col("_parsed").isNotNull())
    return df.withColumn(column, parsed).where(C.q(column).isNotNull())


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (or NaN) in the listed columns (default: all)."""
    columns = list(columns) if columns is not None else df.columns
    cond: Column = F.lit(True)
    for name in columns:
        dtype = df.schema[name].dataType
        cond = cond & C.nan_to_null(C.q(name), dtype).isNotNull()
    return df.where(cond)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Only the numeric or only the text columns, in order."""
    if kind == "numeric":
        return df.select(*[C.q(c) for c in C.numeric_columns(df)])
    if kind == "text":
        return df.select(*[C.q(c) for c in C.string_columns(df)])
    raise ValueError(f"unknown column kind {kind!r}")


def label_to_flag(df: DataFrame, label: str = "churn_label", out: str = "churn_flag",
                  positive: str = "Yes") -> DataFrame:
    """Add a never-null 0/1 flag: 1 exactly when the label equals ``positive``."""
    return df.withColumn(out, C.label_flag(label, positive))


__all__ = [
    "strip_column_names", "strip_commas", "impute_median", "impute_mode", "basic_cleaning",
    "drop_columns", "blank_to_zero", "yes_no_columns", "encode_yes_no", "fill_constant",
    "numeric_text_columns", "promote_numeric", "clean_churn", "coerce_numeric",
    "parse_order_date", "drop_incomplete_rows", "select_by_type", "label_to_flag",
]
