"""CSV in and out, and the batch jobs' write-and-replace behaviour."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopsight.plans import cleaning_reports
from shopsight.sources.csv_files import csv_scan, csv_sink, java_encoding


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    rows = [(1, " padded ", 'say "hi", then go', 2.5), (2, "", None, None),
            (3, "Größe", "a,b", -1.0)]
    df = spark.createDataFrame(rows, "id long, a string, b string, x double")
    path = os.path.join(scratch, "out")
    csv_sink(df, path)
    back = csv_scan(spark, path, encoding="UTF-8").orderBy("id").collect()
    assert [r.a for r in back] == [" padded ", None, "Größe"]
    assert [r.b for r in back] == ['say "hi", then go', None, "a,b"]
    assert [r.x for r in back] == [2.5, None, -1.0]
    assert back[0].id == 1


def test_null_tokens_and_latin1(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "wb") as fh:
        fh.write("k,v,t\n1,NA,caf\xe9\n2,3.5, \n3,N/A,null\n".encode("latin-1"))
    df = csv_scan(spark, path).orderBy("k")
    assert df.schema["v"].dataType.simpleString() == "double"
    assert [r.v for r in df.collect()] == [None, 3.5, None]
    assert [r.t for r in df.collect()] == ["café", " ", None]
    assert java_encoding("latin1") == "ISO-8859-1"


def test_clean_job_writes_both_tables_and_replaces(spark, tiny, scratch):
    out = os.path.join(scratch, "clean")
    for _ in range(2):
        paths = cleaning_reports.clean_tables(spark, tiny, out)
    sales = spark.read.parquet(paths["order_lines"])
    churn = spark.read.parquet(paths["telco_customers"])
    assert sales.count() == spark.read.parquet(f"{tiny}/order_lines.parquet").count()
    assert churn.count() == spark.read.parquet(f"{tiny}/telco_customers.parquet").count()
    assert "lat_long" not in churn.columns
    assert sales.where(F.col("sales").isNull()).count() == 0
    assert churn.schema["zip_code"].dataType.simpleString() == "bigint"


def test_dashboard_refresh_writes_every_output(spark, tiny, scratch):
    from shopsight.plans import dashboard

    paths = dashboard.refresh_dashboard(spark, tiny, os.path.join(scratch, "dash"))
    expected = {"clean_order_lines", "clean_telco_customers", "sales_kpis", "sales_trend",
                "profit_trend", "sales_insights", "churn_kpis", "churn_by_contract",
                "churn_by_payment", "churn_insights", "profitability_by_dimension",
                "monthly_series", "forecast", "anomalies", "actual_vs_forecast"}
    assert set(paths) == expected
    months = spark.read.parquet(paths["monthly_series"]).count()
    assert spark.read.parquet(paths["forecast"]).count() == months + 6
    assert spark.read.parquet(paths["anomalies"]).count() == months
    assert spark.read.parquet(paths["sales_kpis"]).count() == 1


def test_seasonal_anomaly_job_flags_only_observed_months(spark, tiny):
    from shopsight.plans import forecasting

    out = forecasting.forecast_anomaly_job(spark, tiny).collect()
    months = forecasting.monthly_series(spark, tiny).count()
    assert len(out) == months
    assert all(isinstance(r.anomaly, bool) for r in out)
    flagged = [r for r in out if r.anomaly]
    assert all(r.y < r.yhat_lower or r.y > r.yhat_upper for r in flagged)
