"""Approximate statistics from mergeable sketches, for tables too large for
exact answers: each task summarises its rows into a small sketch, sketches
merge in the shuffle, and the error bound does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.columns import nan_to_null, q

# Rank error of percentile_approx is about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Frequent-items sketch size; its count error is about 3.5 / size of the rows.
TOP_K_TRACKED = 8192


def approx_distinct_by(df: DataFrame, value: str, key: str) -> DataFrame:
    """(key, approx) per non-null key, plus a row with key NULL for the whole
    table, from one HyperLogLog sketch per key merged for the total."""
    sketches = df.groupBy(q(key).alias("_k"), (q(key).isNull()).alias("_null")).agg(
        F.hll_sketch_agg(q(value), HLL_LG_K).alias("_s"))
    per_key = sketches.where(~F.col("_null")).select(
        F.col("_k").alias(key), F.hll_sketch_estimate("_s").cast("double").alias("approx"))
    total = sketches.agg(F.hll_union_agg("_s").alias("_s")).select(
        F.lit(None).cast("string").alias(key),
        F.hll_sketch_estimate("_s").cast("double").alias("approx"))
    return per_key.unionByName(total)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(column_name, n, quantiles array) per column, NaN as NULL; n is exact."""
    long_df = (df.select(*[nan_to_null(q(c), df.schema[c].dataType).cast("double").alias(c)
                           for c in columns])
               .unpivot([], list(columns), "column_name", "v"))
    return long_df.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", list(probs), accuracy).alias("quantiles"))


def approx_median_fill(df: DataFrame, columns: Sequence[str], to_double: bool = True,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Fill NULL/NaN with an approximate median (a value of the column whose
    rank is within about 1/accuracy of the middle)."""
    stats = approx_quantiles(df, columns, [0.5], accuracy).collect()
    medians = {r["column_name"]: (r["quantiles"][0] if r["quantiles"] else None) for r in stats}
    out = []
    for f in df.schema.fields:
        col = q(f.name)
        if f.name in medians:
            col = nan_to_null(col, f.dataType).cast("double") if to_double else col
            if medians[f.name] is not None:
                col = F.coalesce(col, F.lit(float(medians[f.name])))
        out.append(col.alias(f.name))
    return df.select(*out)


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float = 0.01,
                  tracked: int = TOP_K_TRACKED) -> DataFrame:
    """(column_name, value, approx_count) for values holding at least about
    ``min_share`` of the rows, from a frequent-items sketch per column.

    The sketch's count error is about 3.5 / ``tracked`` of the rows, so the
    cut-off sits halfway between ``min_share`` and half of it: every value
    above ``min_share`` is kept and none below half of it.
    """
    n = df.count()
    k = int(2 / min_share) + 1
    long_df = (df.select(*[q(c).cast("string").alias(c) for c in columns])
               .unpivot([], list(columns), "column_name", "value")
               .where(F.col("value").isNotNull()))
    tops = long_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {k}, {tracked})").alias("_top"))
    cut = 0.75 * min_share * n
    return (tops.select("column_name", F.explode("_top").alias("t"))
            .select("column_name", F.col("t.item").alias("value"),
                    F.col("t.count").cast("bigint").alias("approx_count"))
            .where(F.col("approx_count") >= F.lit(cut)))
