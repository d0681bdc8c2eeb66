"""Reading the shop's tables from a folder of Parquet files.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
parts). Readers are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
TELCO_CUSTOMERS = "telco_customers"
CHURN_SCORES = "churn_scores"
ANALYST_QUESTIONS = "analyst_questions"
FEED_LINES = "feed_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_LINES)


def telco_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TELCO_CUSTOMERS)


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHURN_SCORES)


def analyst_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ANALYST_QUESTIONS)


def monthly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_scores")


def customer_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_links")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)
