"""Sketch-based statistics of the order lines, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import approximate
from shopsight.sources.tables import order_lines

SALES_MEASURES = ["sales", "quantity", "discount", "profit"]
PERCENTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders per region and overall (region NULL)."""
    return approximate.approx_distinct_by(order_lines(spark, folder), "order_id", "region") \
        .withColumnRenamed("approx", "approx_orders")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line measures with gaps filled by approximate medians."""
    df = order_lines(spark, folder).select("row_id", *SALES_MEASURES)
    return approximate.approx_median_fill(df, SALES_MEASURES)


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles per measure."""
    qs = approximate.approx_quantiles(order_lines(spark, folder), SALES_MEASURES, PERCENTILES)
    names = ["p01", "p25", "p50", "p75", "p99"]
    return qs.select("column_name", F.col("n").cast("bigint"),
                     *[F.col("quantiles")[i].alias(n) for i, n in enumerate(names)])


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Products and customers holding at least 1% of order lines."""
    return approximate.heavy_hitters(order_lines(spark, folder), ["product_id", "customer_id"],
                                     0.01)
