"""One sales table from the exported order lines and the landed feed, stored by order month."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.columns import month_start, nan_to_null, parse_date_column
from shopsight.session import build_session, cut_lineage, job_folder
from shopsight.sources.feed_csv import FIELDS, parse_feed
from shopsight.sources.tables import feed_lines, order_lines
from shopsight.sources.versions import read_version, write_version


def merge_sources(export: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per row id: the export's if it has one, else the feed record that comes first by file and line.

    Both sources meet in a single aggregation, which takes the least of
    (source, file, line, content) for each id. So neither the order of rows nor
    that of files matters, and copies of a row combine before they travel.
    Dates that don't parse become null and their lines stay; NaN becomes null.
    """
    def rows(df: DataFrame, source: str, *place) -> DataFrame:
        values = [nan_to_null(f, df.schema[f].dataType).alias(f) for f in FIELDS if f != "order_date"]
        day = parse_date_column(df, "order_date").alias("order_date")
        return df.where("row_id is not null").select(
            "row_id", F.struct(*[p.alias(n) for p, n in zip((F.lit(source == "feed"), *place), ("later", "file", "line"))],
                               F.lit(source).alias("source"), month_start(day).alias("order_month"), day, *values).alias("row"))

    none = F.lit(None)
    both = rows(export, "export", none.cast("string"), none.cast("long")).union(rows(feed, "feed", F.col("file_name"), F.col("line_no")))
    columns = ["source", "order_month", *[f for f in FIELDS if f != "row_id"]]
    return both.groupBy("row_id").agg(F.min("row").alias("row")).select("row_id", *[F.col("row")[c].alias(c) for c in columns])


def merge_sales(spark: SparkSession, source: str, output: str) -> dict[str, str]:
    """Write the merged table and the feed records that could not be used; a rerun replaces both."""
    typed, quarantine = parse_feed(feed_lines(spark, source), required=("row_id",))
    paths = {"sales": f"{output.rstrip('/')}/sales", "quarantine": f"{output.rstrip('/')}/quarantine"}
    write_version(quarantine, paths["quarantine"])
    # Parsing fills a task's compiled code by itself, so the feed is stored before dates are read.
    write_version(merge_sources(order_lines(spark, source), cut_lineage(typed)), paths["sales"], ["order_month"])
    return paths


def sales_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export and the feed; the merged sales table as stored."""
    paths = merge_sales(spark, folder, job_folder(spark, "sales-history", folder))
    return read_version(spark, paths["sales"]).select("row_id", "source", F.col("order_month").cast("date").alias("order_month"),
                                                      *[f for f in FIELDS if f != "row_id"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Merge exported and landed order lines into one sales table.")
    parser.add_argument("source", help="folder with order_lines.parquet and feed_lines.parquet")
    parser.add_argument("output", help="folder that receives sales and quarantine")
    args = parser.parse_args(argv)
    for name, path in merge_sales(build_session("shopsight-sales-history"), args.source, args.output).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
