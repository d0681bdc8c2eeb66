"""Sales dashboard reports over a folder holding the ``order_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import breakdowns, cleaning, insights, kpis
from shopsight.sources.tables import order_lines


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline sales figures over the raw order lines."""
    return kpis.sales_kpis(order_lines(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, yyyy-MM, for lines whose order date parses."""
    return kpis.sales_trend(order_lines(spark, folder))


def profit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit, yyyy-MM, for lines whose order date parses."""
    return kpis.profit_trend(order_lines(spark, folder))


def sales_kpis_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Headline sales figures as the dashboard shows them: over the order lines
    after the generic cleaning (medians and modes filled in)."""
    used = order_lines(spark, folder).select("order_id", "category", "region", "sales", "profit", "discount")
    return kpis.sales_kpis(cleaning.basic_cleaning(used))


def profitability_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and profit rank per segment, category and region value."""
    return breakdowns.profitability_by_dimension(order_lines(spark, folder))


def compare_groups(spark: SparkSession, folder: str,
                   categories: tuple[str, ...] = ("Electronics", "Office")) -> DataFrame:
    """Mean sales and profit per line for the chosen categories."""
    return breakdowns.compare_groups(order_lines(spark, folder), categories)


def sales_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based sales findings over the raw order lines."""
    return insights.sales_insights(order_lines(spark, folder))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales, total profit and mean discount % of the order lines."""
    return kpis.sales_totals(order_lines(spark, folder))


def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct orders."""
    return kpis.distinct_orders(order_lines(spark, folder))


def top_group_by_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The category with the largest sales and the region with the largest profit."""
    lines = order_lines(spark, folder)
    return kpis.top_group_by_sum(lines, "category", "sales").unionByName(
        kpis.top_group_by_sum(lines, "region", "profit"))


def discount_loss_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The heavy-discount-loss finding alone."""
    return insights.discount_loss_rule(order_lines(spark, folder))


def category_profit_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The best and worst category findings alone."""
    return insights.category_profit_rule(order_lines(spark, folder))
