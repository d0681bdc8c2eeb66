"""Which customer attributes move with churn: correlation ranking, overall
and within a segment such as the highest payers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import nan_to_null, numeric_columns, q
from shopsight.functions.stats import exact_quantiles
from shopsight.operators.profiling import pair_correlations


def churn_drivers(df: DataFrame, label: str = "churn_value",
                  candidates: Sequence[str] | None = None, top: int = 3) -> DataFrame:
    """(rank, column_name, correlation): the ``top`` candidates with the
    largest absolute Pearson correlation with ``label`` (ties by name);
    candidates without a correlation are not ranked."""
    cands = list(candidates) if candidates is not None else [
        c for c in numeric_columns(df) if c != label]
    corr = pair_correlations(df, [(c, label) for c in cands]).where(
        F.col("correlation").isNotNull())
    order = Window.partitionBy(F.lit(0)).orderBy(F.abs("correlation").desc(),
                                                 F.col("column_a").asc())
    # ``corr`` has one row per candidate column: a bounded, schema-sized table.
    return (corr.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", F.col("column_a").alias("column_name"), "correlation"))


def segment_drivers(df: DataFrame, by: str = "monthly_charges", q_level: float = 0.75,
                    label: str = "churn_value", candidates: Sequence[str] | None = None,
                    top: int = 3) -> DataFrame:
    """Churn drivers among rows whose ``by`` is above its exact ``q_level``
    quantile; the threshold is repeated on every row."""
    cands = list(candidates) if candidates is not None else [
        c for c in numeric_columns(df) if c != label]
    quant = exact_quantiles(df, [by], [q_level]).first()
    threshold = None if quant is None else quant["quantile"]
    value = nan_to_null(q(by), df.schema[by].dataType)
    subset = df.where(value > F.lit(threshold)) if threshold is not None else df.where(F.lit(False))
    return (churn_drivers(subset, label, cands, top)
            .withColumn("threshold", F.lit(threshold).cast("double")))
