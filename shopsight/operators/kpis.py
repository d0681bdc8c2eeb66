"""Headline figures and breakdowns for the sales and churn dashboards.

Each operator takes a DataFrame and the names of the columns it reads, so the
same code serves the raw export, the cleaned table or any other source with
equivalent columns. NaN counts as missing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.columns import (argmax_key, clean_measure, month_start,
                                         parse_date_column, q)


def sales_kpis(df: DataFrame, sales: str = "sales", profit: str = "profit",
               discount: str = "discount", order_id: str = "order_id",
               category: str = "category", region: str = "region") -> DataFrame:
    """One row: total sales and profit, average discount %, distinct orders,
    the category with the largest sales sum and the region with the largest
    profit sum (smallest name on ties; NULL names are not candidates).

    One scan feeds a grouping-sets aggregate over (category), (region),
    (order_id) and the grand total; a second, global aggregate over that small
    result picks the winners. The order-id set is the distinct count's
    shuffle, with map-side combining, so nothing gathers in one task.
    """
    base = df.select(
        q(category).alias("k_cat"), q(region).alias("k_reg"), q(order_id).alias("k_ord"),
        clean_measure(df, sales).alias("s"), clean_measure(df, profit).alias("p"),
        clean_measure(df, discount).alias("d"))
    grouped = base.groupingSets(
        [["k_cat"], ["k_reg"], ["k_ord"], []], "k_cat", "k_reg", "k_ord"
    ).agg(F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("d").alias("d_sum"),
          F.count("d").alias("d_n"), F.grouping_id().alias("gid"))
    # grouping_id bits follow (k_cat, k_reg, k_ord): 0b011 = by category,
    # 0b101 = by region, 0b110 = by order id, 0b111 = grand total.
    by_cat, by_reg, by_ord, total = (F.col("gid") == 3, F.col("gid") == 5,
                                     F.col("gid") == 6, F.col("gid") == 7)
    return grouped.agg(
        F.bround(F.coalesce(F.max(F.when(total, F.col("s"))), F.lit(0.0)), 2).alias("total_sales"),
        F.bround(F.coalesce(F.max(F.when(total, F.col("p"))), F.lit(0.0)), 2).alias("total_profit"),
        F.bround(F.max(F.when(total, F.col("d_sum") / F.col("d_n"))) * 100, 2)
        .alias("avg_discount_pct"),
        F.count_if(by_ord & F.col("k_ord").isNotNull()).cast("bigint").alias("total_orders"),
        argmax_key(F.when(by_cat, F.col("k_cat")), F.coalesce(F.col("s"), F.lit(0.0)))
        .alias("top_category"),
        argmax_key(F.when(by_reg, F.col("k_reg")), F.coalesce(F.col("p"), F.lit(0.0)))
        .alias("most_profitable_region"),
    )


def sales_totals(df: DataFrame, sales: str = "sales", profit: str = "profit",
                 discount: str = "discount") -> DataFrame:
    """One row: sums of sales and profit and the mean discount x 100, each
    rounded half-even to 2 places (NaN and NULL skipped; no values sums to 0)."""
    return df.agg(
        F.bround(F.coalesce(F.sum(clean_measure(df, sales)), F.lit(0.0)), 2).alias("total_sales"),
        F.bround(F.coalesce(F.sum(clean_measure(df, profit)), F.lit(0.0)), 2)
        .alias("total_profit"),
        F.bround(F.avg(clean_measure(df, discount)) * 100, 2).alias("avg_discount_pct"))


def distinct_orders(df: DataFrame, order_id: str = "order_id") -> DataFrame:
    """One row: the exact number of distinct non-null order ids."""
    return df.agg(F.count_distinct(q(order_id)).cast("bigint").alias("total_orders"))


def top_group_by_sum(df: DataFrame, key: str, measure: str) -> DataFrame:
    """One row (group_column, measure, top_value, total): the non-null key with
    the largest sum of ``measure`` (a group of only NULLs sums to 0), the
    smallest key on ties."""
    sums = (df.where(q(key).isNotNull())
            .groupBy(q(key).alias("_k"))
            .agg(F.coalesce(F.sum(clean_measure(df, measure)), F.lit(0.0)).alias("_s")))
    best = F.min(F.struct((-F.col("_s")).alias("m"), F.col("_k").alias("k")))
    return sums.agg(best.alias("_b")).select(
        F.lit(key).alias("group_column"), F.lit(measure).alias("measure"),
        F.col("_b.k").cast("string").alias("top_value"), (-F.col("_b.m")).alias("total"))


def top_value(df: DataFrame, column: str, default: str = "N/A", out: str | None = None) -> DataFrame:
    """One row: the most frequent non-null value of ``column`` (smallest on
    ties), or ``default`` when the column is absent or all NULL."""
    out = out or f"top_{column}"
    if column not in df.columns:
        return df.sparkSession.range(1).select(F.lit(default).alias(out))
    counts = (df.where(q(column).isNotNull()).groupBy(q(column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return counts.agg(F.coalesce(argmax_key(F.col("_v"), F.col("_n")), F.lit(default))
                      .alias(out))


def monthly_totals(df: DataFrame, measure: str, date_col: str = "order_date",
                   keys: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """(keys..., ds, total): per calendar month with at least one parsed date,
    the sum of non-null ``measure`` (0 when all are null). Unparseable dates
    are left out; empty months are absent."""
    out = out or measure
    parsed = df.select(*[q(k).alias(k) for k in keys],
                       month_start(parse_date_column(df, date_col)).alias("ds"),
                       clean_measure(df, measure).alias("_m"))
    return (parsed.where(F.col("ds").isNotNull())
            .groupBy(*keys, "ds")
            .agg(F.coalesce(F.sum("_m"), F.lit(0.0)).alias(out)))


def sales_trend(df: DataFrame, sales: str = "sales", date_col: str = "order_date") -> DataFrame:
    """(month yyyy-MM, sales), ascending by month."""
    series = monthly_totals(df, sales, date_col, out="sales")
    return (series.select(F.date_format("ds", "yyyy-MM").alias("month"), "sales")
            .orderBy("month"))


def profit_trend(df: DataFrame, profit: str = "profit", date_col: str = "order_date") -> DataFrame:
    """(month yyyy-MM, profit), ascending by month."""
    series = monthly_totals(df, profit, date_col, out="profit")
    return (series.select(F.date_format("ds", "yyyy-MM").alias("month"), "profit")
            .orderBy("month"))


def churn_kpis(df: DataFrame, churn: str = "churn_value", monthly: str = "monthly_charges",
               tenure: str = "tenure_months", reason: str | None = "churn_reason") -> DataFrame:
    """One row: churn rate %, mean monthly charge, mean tenure (half-even to 2
    places) and the most frequent churn reason ('N/A' when absent or all NULL).

    One grouping-sets pass computes the means (grand total) and the reason
    counts (by reason); a global aggregate over that small result finishes.
    """
    has_reason = reason is not None and reason in df.columns
    reason_col = q(reason) if has_reason else F.lit(None).cast("string")
    base = df.select(reason_col.alias("k_reason"), clean_measure(df, churn).alias("c"),
                     clean_measure(df, monthly).alias("m"), clean_measure(df, tenure).alias("t"))
    grouped = base.groupingSets([["k_reason"], []], "k_reason").agg(
        F.avg("c").alias("c"), F.avg("m").alias("m"), F.avg("t").alias("t"),
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    total, by_reason = F.col("gid") == 1, F.col("gid") == 0
    return grouped.agg(
        F.bround(F.max(F.when(total, F.col("c"))) * 100, 2).alias("churn_rate_pct"),
        F.bround(F.max(F.when(total, F.col("m"))), 2).alias("avg_monthly_charge"),
        F.bround(F.max(F.when(total, F.col("t"))), 2).alias("avg_tenure_months"),
        F.coalesce(argmax_key(F.when(by_reason, F.col("k_reason")), F.col("n")),
                   F.lit("N/A")).alias("top_churn_reason"),
    )


def churn_rate_by(df: DataFrame, key: str, churn: str = "churn_value",
                  out_key: str | None = None) -> DataFrame:
    """(key, customers, churn_rate, churn_pct) per non-NULL key value."""
    out_key = out_key or key
    return (df.where(q(key).isNotNull())
            .groupBy(q(key).alias(out_key))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(clean_measure(df, churn)).alias("churn_rate"))
            .withColumn("churn_pct", F.col("churn_rate") * 100))


def churn_by_contract(df: DataFrame, contract: str = "contract",
                      churn: str = "churn_value") -> DataFrame:
    return churn_rate_by(df, contract, churn, "contract").select(
        "contract", "customers", "churn_rate", "churn_pct")


def churn_by_payment(df: DataFrame, payment: str = "payment_method",
                     churn: str = "churn_value") -> DataFrame:
    return churn_rate_by(df, payment, churn, "payment_method").select(
        "payment_method", "customers", "churn_rate", "churn_pct")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, n_rows) for each named DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
