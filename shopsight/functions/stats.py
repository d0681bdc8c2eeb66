"""Exact column statistics computed as distributed jobs.

Spark's ``median``/``percentile``/``mode`` aggregates keep every distinct value
of a group in one buffer, and for a whole-table statistic that buffer lives in
one task. Modes reduce to (column, value, count) first, which map-side combining shrinks
even when one value holds most rows. Quantiles narrow the range that holds a
wanted rank until it fits in a task.

Statistics that come back to the driver are bounded: one value per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import nan_to_null, q


def value_counts(df: DataFrame, columns: Sequence[str], cast: str | None = None,
                 nan_as_null: bool = True) -> DataFrame:
    """(column_name, value, n) for every non-null value of every listed column."""
    exprs = []
    for name in columns:
        dtype = df.schema[name].dataType
        col = nan_to_null(q(name), dtype) if nan_as_null else q(name)
        exprs.append(col.cast(cast).alias(name) if cast else col.alias(name))
    long_df = df.select(*exprs).unpivot([], list(columns), "column_name", "value")
    return (long_df.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


@dataclass(frozen=True)
class Span:
    """Where the value of one rank lies: strictly between two values (``None``: no bound), or found."""

    column: str
    rank: int
    rows: int
    after: float | None = None
    before: float | None = None
    #: Rows of the column up to ``after``.
    below: int = 0
    found: float | None = None

    def inside(self, value: Column) -> Column:
        return value.isNotNull() & (F.lit(True) if self.after is None else value > self.after) & (
            F.lit(True) if self.before is None else value < self.before)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    rows_per_task: int = 500_000) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * p of the
    sorted non-null values (NaN excluded), for each column and probability.

    Returns (column_name, prob, quantile, n); a column without values has no row.

    Values are selected, not sorted. Each step reads the table for a sketch of
    the range that holds a wanted rank and for exact counts around it, and keeps
    about a thousandth of the range. Only what is left below ``rows_per_task``
    rows is ranked, so the table's distinct values never travel.
    """
    values = df.select(*[nan_to_null(q(c), df.schema[c].dataType).cast("double").alias(c) for c in columns])
    sizes = values.agg(*[F.count(q(c)).alias(c) for c in columns]).first() if columns else {}
    places = {(c, p): (sizes[c] - 1) * p for c in columns for p in probs if sizes[c]}
    spans = {Span(c, k, sizes[c]) for (c, _), x in places.items() for k in (math.floor(x), math.ceil(x))}
    while wide := [s for s in spans if s.found is None and s.rows > rows_per_task]:
        spans = spans.difference(wide).union(_narrowed(values, wide))
    found = {(s.column, s.rank): s.found for s in spans if s.found is not None} | _ranked(values, [s for s in spans if s.found is None])

    def between(c: str, x: float) -> float:
        low, high = found[c, math.floor(x)], found[c, math.ceil(x)]
        return low + (x - math.floor(x)) * (high - low) if high != low else low

    return df.sparkSession.createDataFrame(
        [(c, float(p), between(c, x), sizes[c]) for (c, p), x in places.items()], "column_name string, prob double, quantile double, n long")


def _narrowed(values: DataFrame, spans: Sequence[Span], accuracy: int = 10_000) -> list[Span]:
    """Each span cut down to the part between two values close to its rank, or its value if it is one of these."""
    def near(s: Span) -> Column:
        at = (s.rank - s.below) / s.rows
        return F.percentile_approx(F.when(s.inside(q(s.column)), q(s.column)),
                                   [max(0.0, at - 3 / accuracy), min(1.0, at + 3 / accuracy)], accuracy)

    bounds = values.agg(*[near(s).alias(str(i)) for i, s in enumerate(spans)]).first()
    parts = []
    for s, (low, high) in zip(spans, bounds):
        v = q(s.column)
        parts.append(F.array(*[F.count_if(s.inside(v) & x) for x in (v < low, v == low, (v > low) & (v < high), (v == high) & (v > low))]))
    counts = values.agg(*[x.alias(str(i)) for i, x in enumerate(parts)]).first()
    result = []
    for s, (low, high), (less, lows, middle, highs) in zip(spans, bounds, counts):
        k, more = s.rank - s.below, s.rows - less - lows - middle - highs
        if k < less:
            result.append(replace(s, before=low, rows=less))
        elif k < less + lows:
            result.append(replace(s, found=low))
        elif k < less + lows + middle:
            result.append(replace(s, after=low, before=high, below=s.below + less + lows, rows=middle))
        elif k < s.rows - more:
            result.append(replace(s, found=high))
        else:
            result.append(replace(s, after=high, below=s.below + s.rows - more, rows=more))
    return result


def _ranked(values: DataFrame, spans: Sequence[Span]) -> dict[tuple[str, int], float]:
    """The values of ranks in spans that fit in a task. Ranks in one span share its rows."""
    if not spans:
        return {}
    shared = {(s.column, s.after, s.before): s for s in spans}
    keys = list(shared)
    inside = F.array(*[F.when(shared[k].inside(q(k[0])), F.struct(F.lit(i).alias("span"), q(k[0]).alias("value"))) for i, k in enumerate(keys)])
    counts = values.select(F.explode(F.array_compact(inside)).alias("x")).groupBy("x.span", "x.value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("span").orderBy("value"))
    wanted = F.create_map(*[x for i, k in enumerate(keys) for x in (
        F.lit(i), F.array(*[F.lit(s.rank - s.below) for s in spans if (s.column, s.after, s.before) == k]))])
    hits = counts.withColumn("upto", upto).withColumn("rank", F.explode(F.array_distinct(wanted[F.col("span")]))).where(
        (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
    return {(keys[r["span"]][0], r["rank"] + shared[keys[r["span"]]].below): r["value"] for r in hits.select("span", "rank", "value").collect()}


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each listed column (mean of the two middle values for an
    even count); ``None`` for a column with no non-null value."""
    if not columns:
        return {}
    found = {r["column_name"]: r["quantile"] for r in exact_quantiles(df, columns, [0.5]).collect()}
    return {c: found.get(c) for c in columns}


def modes_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode): most frequent non-null value per column, compared as
    exact text; the smallest in code-point order wins a tie."""
    counts = value_counts(df, columns, cast="string", nan_as_null=False)
    return counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))["v"].alias("mode"))


def exact_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    if not columns:
        return {}
    found = {r["column_name"]: r["mode"] for r in modes_table(df, columns).collect()}
    return {c: found.get(c) for c in columns}


def null_counts(df: DataFrame, columns: Sequence[str] | None = None,
                nan_as_null: bool = True) -> dict[str, int]:
    """Missing values per column in one pass (NaN counts for float columns)."""
    columns = list(columns) if columns is not None else df.columns
    if not columns:
        return {}
    aggs = []
    for name in columns:
        dtype = df.schema[name].dataType
        col = nan_to_null(q(name), dtype) if nan_as_null else q(name)
        aggs.append(F.count_if(col.isNull()).alias(name))
    row = df.agg(*aggs).first()
    return {c: int(row[c]) for c in columns}
