"""The merged sales table on rows whose result is worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopsight.plans.sales_history import merge_sales, sales_history_merge
from shopsight.sources.feed_csv import FIELDS, HEADER
from shopsight.sources.versions import read_version, write_version

NUMBERS = {"row_id": "long", "quantity": "long", "sales": "double", "discount": "double", "profit": "double"}


def line(**values) -> str:
    return ",".join(str(values.get(f, "")) for f in FIELDS)


def save(spark, folder, turned=False):
    """Made-up lines: copies, ids in both sources and in several files, bad and missing values."""
    schema = ", ".join(f"{f} {NUMBERS.get(f, 'string')}" for f in FIELDS)
    export = [(1, "3/2/2021", 10.0), (1, "3/2/2021", 10.0), (2, "31/02/2021", float("nan")), (None, "3/2/2021", 5.0)]
    rows = [tuple({"row_id": i, "order_date": d, "sales": s, "city": " A, b"}.get(f) for f in FIELDS) for i, d, s in export]
    feed = {"b.csv": [line(row_id=3, city="late"), line(row_id=1, city="known"), "   ", ""],
            "a.csv": [line(row_id=3, city="first", order_date="1/3/2022", sales='"1,234.5"'), line(row_id=3, city="second"),
                      line(city="no id"), line(row_id="x"), "4,short"]}
    lines = [(name, i + 2, text) for name, texts in feed.items() for i, text in enumerate(texts)]
    lines += [(name, 1, ",".join(HEADER)) for name in feed]
    if turned:
        rows, lines = rows[::-1], lines[::-1]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "order_lines.parquet"))
    spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(3 if turned else 1).write.parquet(
        os.path.join(folder, "feed_lines.parquet"))


@pytest.mark.parametrize("turned", [False, True])
def test_precedence_quarantine_and_reruns(spark, scratch, turned):
    save(spark, scratch, turned)
    paths = merge_sales(spark, scratch, f"{scratch}/out")
    merge_sales(spark, scratch, f"{scratch}/out")
    day = dt.date
    got = read_version(spark, paths["sales"]).select("row_id", "source", "order_month", "order_date", "city", "sales").collect()
    assert sorted(map(tuple, got)) == [(1, "export", day(2021, 2, 1), day(2021, 2, 3), " A, b", 10.0), (2, "export", None, None, " A, b", None),
                                       (3, "feed", day(2022, 3, 1), day(2022, 3, 1), "first", 1234.5)]
    bad = {(r.file_name, r.line_no): r.reason for r in read_version(spark, paths["quarantine"]).collect()}
    assert bad == {("a.csv", 4): "row_id is missing", ("a.csv", 5): "row_id is not an integer",
                   ("a.csv", 6): "expected 21 fields, found 2", ("b.csv", 4): "expected 21 fields, found 1"}


def test_a_run_that_breaks_off_leaves_the_table(spark, scratch):
    write_version(spark.range(3), scratch)
    with pytest.raises(Exception, match="broken"):
        write_version(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), scratch)
    assert read_version(spark, scratch).count() == 3


def test_every_id_comes_once(spark, tiny):
    merged = sales_history_merge(spark, tiny)
    ids = spark.read.parquet(f"{tiny}/order_lines.parquet").select("row_id").distinct().count()
    counts = merged.groupBy("source").count().collect()
    assert merged.select("row_id").distinct().count() == merged.count() and dict(map(tuple, counts))["export"] == ids
