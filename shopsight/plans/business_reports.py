"""Reports that answer single business questions across the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import clean_measure, nan_to_null, parse_day_first
from shopsight.operators import cleaning, forecast, seasonal_model
from shopsight.session import cut_lineage, job_folder
from shopsight.sources.csv_files import csv_scan, csv_sink
from shopsight.sources.tables import churn_scores, customer_links, monthly_scores, order_lines, telco_customers


def select_by_type(spark: SparkSession, folder: str, kind: str = "numeric") -> DataFrame:
    """The numeric (or text) columns of the order lines, for plots and scaling."""
    return cleaning.select_by_type(order_lines(spark, folder), kind)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines saved as CSV and loaded back, with marks for missing values as nulls."""
    lines = order_lines(spark, folder)
    path = job_folder(spark, "csv", folder)
    csv_sink(lines.select(*[F.col(c).cast("string").alias(c) for c in lines.columns]), path)
    # Quoted text may hold line breaks.
    return csv_scan(spark, path, encoding="UTF-8", schema=lines.schema, multiline=True)


def forecast_seasonal_by_region_category(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Trend-plus-yearly-season forecast of every region and category, each fitted on its own."""
    keys = ["region", "category"]
    series = cut_lineage(forecast.monthly_series(order_lines(spark, folder), keys))
    return seasonal_model.trend_season_forecast(series, keys, periods=periods)


def churn_scores_drift(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Population stability index of each model's scores per month against its first month.

    A score of 0.3 opens the fourth bin of ten although 0.3 * 10 is not exact
    in binary, so bins are found by comparing with their written bounds.
    """
    scores = monthly_scores(spark, folder)
    bounds = F.array(*[F.lit(round(i / bins, 12)) for i in range(1, bins)])
    counted = (scores.withColumn("score", nan_to_null(F.col("score"), scores.schema["score"].dataType))
               .where("score is not null")
               .groupBy("model_name", F.trunc("scored_at", "month").alias("month"),
                        F.size(F.filter(bounds, lambda b: b <= F.col("score"))).alias("bin")).agg(F.count("*").alias("n")))
    months = counted.groupBy("model_name", "month").agg(
        F.sum("n").alias("n_scores"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))
    first = F.first(F.struct("bins", "n_scores")).over(Window.partitionBy("model_name").orderBy("month"))
    share = lambda side, i: F.greatest(F.coalesce(side["bins"][i] / side["n_scores"], F.lit(0.0)), F.lit(0.0))
    filled = lambda x: F.when(x == 0, 0.0001).otherwise(x)
    sides = months.withColumn("first", first).withColumn("now", F.struct("bins", "n_scores"))
    parts = []
    for i in range(bins):
        p, q = filled(share(F.col("now"), F.lit(i))), filled(share(F.col("first"), F.lit(i)))
        parts.append((p - q) * F.log(p / q))
    return sides.select("model_name", "month", "n_scores", sum(parts[1:], parts[0]).alias("psi"))


def discount_limit_what_if(spark: SparkSession, folder: str, limit: float = 0.4) -> DataFrame:
    """Profit per category as it was, and had no line been discounted beyond ``limit``.

    Units and list prices stay; a line above the limit would have earned the
    difference in sales as additional profit.
    """
    lines = order_lines(spark, folder)
    sales, profit, discount = (clean_measure(lines, c) for c in ("sales", "profit", "discount"))
    counted = lines.select("category", sales.alias("sales"), profit.alias("profit"), discount.alias("discount")).dropna().where("discount < 1")
    over = F.col("discount") > limit
    gain = F.when(over, F.col("sales") / (1 - F.col("discount")) * (1 - limit) - F.col("sales")).otherwise(0.0)
    return counted.groupBy("category").agg(
        F.count("*").alias("n_lines"), F.count_if(over).alias("n_over"), F.sum("profit").alias("profit"),
        F.sum(F.col("profit") + gain).alias("profit_at_limit"))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and spend per month of every telecom customer, over all retail accounts linked to them.

    Order lines are first summed per account, month and order, so an account
    with a large share of the lines reaches the joins as its orders only.
    """
    lines = order_lines(spark, folder)
    month = F.trunc(parse_day_first(F.col("order_date")), "month")
    orders = (lines.select(F.col("customer_id").alias("account"), month.alias("month"), "order_id", clean_measure(lines, "sales").alias("sales"))
              .where("month is not null").groupBy("account", "month", "order_id").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("spend")))
    links = (customer_links(spark, folder).select(F.col("telco_customer_id").alias("customer_id"), F.col("retail_customer_id").alias("account"))
             .dropna().distinct().join(telco_customers(spark, folder).select("customer_id").distinct(), "customer_id", "left_semi"))
    # An order belongs to one account as a rule; counting distinct ids holds where it does not.
    monthly = links.join(orders, "account").groupBy("customer_id", "month").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("spend").alias("spend"))
    to_date = F.sum("spend").over(Window.partitionBy("customer_id").orderBy("month"))
    return monthly.select("customer_id", "month", "orders", "spend", to_date.alias("spend_to_date"))


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly charges that each model expects to lose, per contract and payment method of current customers.

    A model's latest score of a customer counts. Both tables are reduced to one
    row per customer on the map side before they meet.
    """
    customers = telco_customers(spark, folder)
    paying = customers.where("churn_value = 0").select(
        "customer_id", "contract", "payment_method", clean_measure(customers, "monthly_charges").alias("charge")).dropna().distinct()
    scores = churn_scores(spark, folder)
    latest = scores.withColumn("score", clean_measure(scores, "score")).where("score is not null").groupBy(
        "model_name", "customer_id").agg(F.max(F.struct("scored_at", "score_id", "score"))["score"].alias("score"))
    return latest.join(paying, "customer_id").groupBy("model_name", "contract", "payment_method").agg(
        F.count("*").alias("customers"), F.sum("charge").alias("monthly_revenue"),
        F.sum(F.col("charge") * F.col("score")).alias("revenue_at_risk"))
