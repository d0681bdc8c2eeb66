"""Approximate statistics against exact ones, the CSV feed parser against
Python's csv module, and the seasonal forecast on a planted signal."""

from __future__ import annotations

import csv
import datetime
import math

import numpy as np
import pandas as pd

from shopsight.operators import seasonal_model
from shopsight.plans import approximate_reports, feed_reports
from shopsight.sources.feed_csv import FIELDS, HEADER


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    got = {r.region: r.approx_orders
           for r in approximate_reports.approx_distinct_orders(spark, sf001).collect()}
    ol = pd.read_parquet(f"{sf001}/order_lines.parquet")
    assert abs(got[None] - ol.order_id.nunique()) <= 0.05 * ol.order_id.nunique()
    for region, exact in ol.dropna(subset=["region"]).groupby("region").order_id.nunique().items():
        assert abs(got[region] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark, sf001):
    ol = pd.read_parquet(f"{sf001}/order_lines.parquet")
    for r in approximate_reports.approx_column_quantiles(spark, sf001).collect():
        v = ol[r.column_name].astype(float).replace([np.nan], np.nan).dropna().to_numpy()
        assert r.n == len(v)
        for q, got in zip((0.01, 0.25, 0.5, 0.75, 0.99), (r.p01, r.p25, r.p50, r.p75, r.p99)):
            below, at_or_below = (v < got).sum(), (v <= got).sum()
            assert below - 0.005 * len(v) <= q * len(v) <= at_or_below + 0.005 * len(v)


def test_heavy_hitters_bounds(spark, sf001):
    ol = pd.read_parquet(f"{sf001}/order_lines.parquet")
    n = len(ol)
    got = {(r.column_name, r.value): r.approx_count
           for r in approximate_reports.approx_top_values(spark, sf001).collect()}
    for col in ("product_id", "customer_id"):
        counts = ol[col].value_counts()
        for value, c in counts.items():
            if c >= 0.01 * n:
                assert (col, value) in got and abs(got[(col, value)] - c) <= 0.001 * n
            if c < 0.005 * n:
                assert (col, value) not in got
    assert ("customer_id", "AC-KEY-0001") in got


def _python_feed(folder):
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet").sort_values(["file_name", "line_no"])
    out = []
    for rec in lines.itertuples():
        if rec.line_no == 1 or rec.line.strip() == "":
            continue
        fields = next(csv.reader([rec.line]))
        if len(fields) == 21 and [f.strip() for f in fields] == list(HEADER):
            continue
        if len(fields) != 21:
            continue
        vals = [None if f in ("", "NA", "N/A", "null") else f for f in fields]
        rec_ok = True
        typed = []
        for name, v in zip(FIELDS, vals):
            if v is None:
                typed.append(None)
            elif name in ("row_id", "quantity"):
                if not v.lstrip("+-").isdigit():
                    rec_ok = False
                    break
                typed.append(int(v))
            elif name in ("sales", "discount", "profit"):
                try:
                    x = float(v.replace(",", ""))
                    if math.isnan(x) or math.isinf(x):
                        raise ValueError
                    typed.append(x)
                except ValueError:
                    rec_ok = False
                    break
            else:
                typed.append(v)
        if rec_ok:
            out.append((rec.file_name, rec.line_no, *typed))
    return out


def test_feed_ingest_matches_a_python_csv_parse(spark, sf001):
    got = sorted(tuple(r) for r in feed_reports.sales_feed_ingest(spark, sf001).collect())
    want = sorted(_python_feed(sf001))
    assert got == want


def test_seasonal_forecast_recovers_trend_and_season():
    months = np.array([np.datetime64("2018-01") + i for i in range(48)]).astype("datetime64[D]")
    t = np.arange(48)
    y = 1000 + 20 * t + 200 * np.sin(2 * np.pi * t / 12)
    future = np.concatenate([months, (np.datetime64("2022-01") + np.arange(6)).astype("datetime64[D]")])
    yhat, lo, hi = seasonal_model.fit_predict(months, y, future)
    truth = 1000 + 20 * np.arange(54) + 200 * np.sin(2 * np.pi * np.arange(54) / 12)
    assert np.max(np.abs(yhat - truth)) < 60
    assert np.all(lo <= yhat) and np.all(yhat <= hi)


def test_seasonal_forecast_per_series_in_spark(spark):
    rows = [(k, datetime.date(2020 + i // 12, i % 12 + 1, 1), float(10 * i + (5 if k == "a" else 0)))
            for k in ("a", "b") for i in range(30)] + [("c", datetime.date(2020, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "k string, ds date, y double")
    out = seasonal_model.trend_season_forecast(df, ["k"], periods=6).toPandas()
    assert out.groupby("k").size().to_dict() == {"a": 36, "b": 36, "c": 7}
    assert out[out.k == "c"].yhat.isna().all()
    ab = out[out.k != "c"]
    assert (ab.yhat_lower <= ab.yhat).all() and (ab.yhat <= ab.yhat_upper).all()
