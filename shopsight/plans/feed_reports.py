"""Ingest of landed CSV order-line files (as physical lines in ``feed_lines``)."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopsight.session import build_session, job_folder
from shopsight.sources.feed_csv import ingest_feed
from shopsight.sources.tables import feed_lines


def sales_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed ingest into a fresh folder; the typed order lines."""
    paths = ingest_feed(spark, feed_lines(spark, folder), job_folder(spark, "feed", folder))
    return spark.read.parquet(paths["typed"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Ingest landed CSV order-line lines.")
    parser.add_argument("source", help="folder with feed_lines.parquet")
    parser.add_argument("output", help="folder that receives order_lines and quarantine")
    args = parser.parse_args(argv)
    spark = build_session("shopsight-feed")
    for name, path in ingest_feed(spark, feed_lines(spark, args.source), args.output).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
