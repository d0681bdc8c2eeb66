"""Cleaning steps as reports over the raw order-line and churn exports, and
the batch cleaning job that writes both cleaned tables."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import columns as C
from shopsight.operators import cleaning
from shopsight.session import build_session, job_folder
from shopsight.sources.csv_files import read_written, write_table
from shopsight.sources.tables import ORDER_LINES, TELCO_CUSTOMERS, order_lines, telco_customers

SALES_MEASURES = ["sales", "quantity", "discount", "profit"]
STRICT_NUMERIC = ["count", "latitude", "longitude", "tenure_months", "monthly_charges",
                  "total_charges"]


def strip_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with every comma deleted from every text column."""
    return cleaning.strip_commas(order_lines(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line measures with gaps filled by each column's exact median."""
    df = order_lines(spark, folder).select("row_id", *SALES_MEASURES)
    return cleaning.impute_median(df, SALES_MEASURES, to_double=True)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line text columns with gaps filled by each column's mode."""
    df = order_lines(spark, folder)
    text = C.string_columns(df)
    return cleaning.impute_mode(df.select("row_id", *text), text)


def encode_yes_no(spark: SparkSession, folder: str) -> DataFrame:
    """Customer Yes/No text columns as 1/0 flags, other values NULL."""
    df = telco_customers(spark, folder)
    flags = cleaning.yes_no_columns(df)
    return cleaning.encode_yes_no(df.select("customer_id", *flags), flags)


def blank_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Total charges as numbers, a one-space blank counting as zero."""
    df = telco_customers(spark, folder).select("customer_id", "total_charges")
    return cleaning.blank_to_zero(df, "total_charges")


def promote_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The churn export with all-numeric text columns made numeric."""
    return cleaning.promote_numeric(telco_customers(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Total charges cast per value, unparseable text becoming NULL."""
    df = telco_customers(spark, folder).select("customer_id", "total_charges")
    return cleaning.coerce_numeric(df, "total_charges")


def parse_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose day-first order date parses, with the date."""
    df = order_lines(spark, folder).select("row_id", "order_id", "order_date")
    return cleaning.parse_order_date(df, "order_date")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with every numeric model input present."""
    df = telco_customers(spark, folder).select("customer_id", *STRICT_NUMERIC)
    df = cleaning.coerce_numeric(df, "total_charges")
    return cleaning.drop_incomplete_rows(df, STRICT_NUMERIC)


def label_to_flag(spark: SparkSession, folder: str) -> DataFrame:
    """A never-null churn flag from the Yes/No label."""
    df = telco_customers(spark, folder).select("customer_id", "churn_label")
    return cleaning.label_to_flag(df, "churn_label", "churn_flag").select(
        "customer_id", "churn_flag")


def clean_tables(spark: SparkSession, source_folder: str, output_folder: str,
                 fmt: str = "parquet") -> dict[str, str]:
    """Batch cleaning job: generic cleaning of the order lines, churn-specific
    cleaning of the churn export; each written to ``output_folder/<table>``,
    replacing earlier output. Returns the written paths by table."""
    out = output_folder.rstrip("/")
    paths = {ORDER_LINES: f"{out}/{ORDER_LINES}", TELCO_CUSTOMERS: f"{out}/{TELCO_CUSTOMERS}"}
    write_table(clean_order_lines(spark, source_folder), paths[ORDER_LINES], fmt)
    write_table(cleaning.clean_churn(telco_customers(spark, source_folder)),
                paths[TELCO_CUSTOMERS], fmt)
    return paths


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Generic cleaning; quantity is a double whether or not a median filled it."""
    cleaned = cleaning.basic_cleaning(order_lines(spark, folder))
    return cleaned.withColumn("quantity", F.col("quantity").cast("double"))


def clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job into this source's folder; the cleaned order lines."""
    paths = clean_tables(spark, folder, job_folder(spark, "clean", folder))
    return read_written(spark, paths[ORDER_LINES])


def clean_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the churn export alone into its source's folder; the cleaned table."""
    path = f"{job_folder(spark, 'clean-churn', folder)}/{TELCO_CUSTOMERS}"
    write_table(cleaning.clean_churn(telco_customers(spark, folder)), path)
    return read_written(spark, path)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cleaned table. Both cleanings keep every row by design (they
    only rewrite values), so the counts are taken on the inputs without
    running the cleaning statistics."""
    parts = [(ORDER_LINES, order_lines(spark, folder)),
             (TELCO_CUSTOMERS, telco_customers(spark, folder))]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean the order-line and churn exports.")
    parser.add_argument("source", help="folder with order_lines.parquet and telco_customers.parquet")
    parser.add_argument("output", help="folder that receives the cleaned tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = build_session("shopsight-clean")
    for table, path in clean_tables(spark, args.source, args.output, args.format).items():
        print(f"{table}: {path}")


if __name__ == "__main__":
    main()
