"""Breakdowns behind the analysts' usual questions: profitability by
dimension, side-by-side category comparison and churn by customer attributes.

Every breakdown is one scan with partial aggregation; windows only run over
the aggregated result, partitioned by dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import clean_measure, q

DEFAULT_DIMENSIONS = ("segment", "category", "region")
SERVICE_COLUMNS = ("phone_service", "multiple_lines", "internet_service", "online_security",
                   "online_backup", "device_protection", "tech_support", "streaming_tv",
                   "streaming_movies")


def profitability_by_dimension(df: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
                               sales: str = "sales", profit: str = "profit") -> DataFrame:
    """(dimension, value, sales, profit, profit_rank) for each non-NULL value
    of each dimension column; ties in profit share a rank."""
    dims = list(dimensions)
    base = df.select(*[q(d).cast("string").alias(d) for d in dims],
                     clean_measure(df, sales).alias("_s"), clean_measure(df, profit).alias("_p"))
    grouped = base.groupingSets([[d] for d in dims], *dims).agg(
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("_p"), F.lit(0.0)).alias("profit"),
        F.grouping_id().alias("_gid"))
    n = len(dims)
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    long_df = grouped.select(dim_name.alias("dimension"), value.alias("value"),
                             "sales", "profit").where(F.col("value").isNotNull())
    w = Window.partitionBy("dimension").orderBy(F.col("profit").desc())
    return long_df.withColumn("profit_rank", F.rank().over(w).cast("int"))


def compare_groups(df: DataFrame, groups: Sequence[str] = ("Electronics", "Office"),
                   key: str = "category", sales: str = "sales",
                   profit: str = "profit") -> DataFrame:
    """(key, n_lines, mean_sales, mean_profit) for each listed value present."""
    chosen = [g for g in groups if g is not None]
    return (df.where(q(key).isin(chosen))
            .groupBy(q(key).alias(key))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg(clean_measure(df, sales)).alias("mean_sales"),
                 F.avg(clean_measure(df, profit)).alias("mean_profit")))


def churn_by_pair(df: DataFrame, first: str = "contract", second: str = "payment_method",
                  churn: str = "churn_value") -> DataFrame:
    """(first, second, churned, customers, churn_rate) per non-NULL pair."""
    c = clean_measure(df, churn)
    return (df.where(q(first).isNotNull() & q(second).isNotNull())
            .groupBy(q(first).alias(first), q(second).alias(second))
            .agg(F.sum(c).cast("bigint").alias("churned"),
                 F.count(F.lit(1)).alias("customers"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_by_service(df: DataFrame, services: Sequence[str] = SERVICE_COLUMNS,
                     churn: str = "churn_value") -> DataFrame:
    """(service, value, customers, churned, churn_rate) for every non-NULL value
    of every service column. One scan, unpivoted, one partial aggregate."""
    present = [s for s in services if s in df.columns]
    long_df = (df.select(*[q(s).cast("string").alias(s) for s in present],
                         clean_measure(df, churn).alias("_c"))
               .unpivot(["_c"], present, "service", "value")
               .where(F.col("value").isNotNull()))
    return (long_df.groupBy("service", "value")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("_c").cast("bigint").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))
