"""Business reports and data-wide rules on small tables with values worked out by hand."""

import datetime as dt
import math
import os

import pytest
from shopsight.plans import business_reports as reports


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_csv_round_trip(spark, scratch):
    rows = [(1, ' a,"b"\\ \n c ', 0.1, dt.datetime(2024, 1, 2, 3, 4, 5, 6)), (2, "NA", float("nan"), None), (3, "", None, None),
            (4, " NA", -1e300, None), (5, "\\", 1 / 3, None), (6, '"', 2.0, None), (7, "007", 3.0, None)]  # made up
    save(spark, scratch, "order_lines", rows, "row_id long, t string, x double, at timestamp_ntz")
    got = reports.csv_round_trip(spark, scratch).orderBy("row_id")
    want = [(i, None if t in ("NA", "") else t, None if x is None or x != x else x, at) for i, t, x, at in rows]
    assert [tuple(r) for r in got.collect()] == want
    assert reports.select_by_type(spark, scratch).columns == ["row_id", "x"]
    assert reports.select_by_type(spark, scratch, "text").columns == ["t"]


def test_drift(spark, scratch):
    at = lambda month: dt.datetime(2024, month, 5)
    rows = [("m", at(1), 0.3), ("m", at(1), 0.25), ("m", at(2), 0.3), ("m", at(2), None), ("m", at(2), float("nan")), ("n", at(2), 1.0)]
    save(spark, scratch, "monthly_scores", rows, "model_name string, scored_at timestamp_ntz, score double")
    got = {(r.model_name, r.month.month): (r.n_scores, r.psi) for r in reports.churn_scores_drift(spark, scratch).collect()}
    psi = (1 - 0.5) * math.log(1 / 0.5) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert got[("m", 1)] == (2, 0.0) and got[("n", 2)] == (1, 0.0)
    assert got[("m", 2)][0] == 1 and math.isclose(got[("m", 2)][1], psi)


def test_discount_limit(spark, scratch):
    rows = [("a", 50.0, -10.0, 0.5), ("a", 60.0, 5.0, 0.4), ("a", None, 5.0, 0.1), ("b", 10.0, 1.0, 0.0), ("b", 0.0, 0.0, 1.0)]
    save(spark, scratch, "order_lines", rows, "category string, sales double, profit double, discount double")
    got = {r.category: tuple(r)[1:] for r in reports.discount_limit_what_if(spark, scratch).collect()}
    assert got["a"] == pytest.approx((2, 1, -5.0, 5.0)) and got["b"] == (1, 0, 1.0, 1.0)


def test_customer_history(spark, scratch):
    save(spark, scratch, "telco_customers", [("t1",), ("t1",), ("t2",), ("t3",)], "customer_id string")
    save(spark, scratch, "customer_links", [("t1", "r1"), ("t1", "r1"), ("t1", "r2"), ("t2", "r1"), ("t9", "r1"), ("t3", None)],
         "telco_customer_id string, retail_customer_id string")
    lines = [("r1", "o1", "3/1/2024", 10.0), ("r1", "o1", "3/1/2024", 10.0), ("r2", "o2", "2024-01-09", None), ("r1", "o3", "1/2/2024", 5.0), ("r1", "o4", "junk", 9.0)]
    save(spark, scratch, "order_lines", lines, "customer_id string, order_id string, order_date string, sales double")
    got = sorted((r.customer_id, r.month.month, r.orders, r.spend, r.spend_to_date) for r in reports.customer_order_history(spark, scratch).collect())
    assert got == [("t1", 1, 2, 20.0, 20.0), ("t1", 2, 1, 5.0, 25.0), ("t2", 1, 1, 20.0, 20.0), ("t2", 2, 1, 5.0, 25.0)]
