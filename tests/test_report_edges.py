"""Hand-worked edge cases of the KPI, findings and forecast operators."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shopsight.operators import forecast, insights, kpis, questions


def test_top_category_ties_go_to_the_smallest_name(spark):
    df = spark.createDataFrame(
        [("o1", "b", "East", 2.0, 1.0, 0.1), ("o2", "a", "East", 2.0, 1.0, 0.1),
         ("o3", None, "West", 9.0, 0.5, 0.2)],
        "order_id string, category string, region string, sales double, profit double, "
        "discount double")
    row = kpis.sales_kpis(df).first()
    assert row.top_category == "a"
    assert row.most_profitable_region == "East"
    assert row.total_orders == 3
    assert row.total_sales == 13.0


def test_nan_counts_as_missing_in_kpis(spark):
    df = spark.createDataFrame(
        [("o1", "a", "r", 1.0, float("nan"), 0.5), ("o1", "a", "r", 3.0, 2.0, None)],
        "order_id string, category string, region string, sales double, profit double, "
        "discount double")
    row = kpis.sales_kpis(df).first()
    assert row.total_profit == 2.0
    assert row.avg_discount_pct == 50.0
    assert row.total_orders == 1


def test_trend_months_without_rows_are_absent(spark):
    df = spark.createDataFrame([("3/1/2020", 1.0), ("9/3/2020", 2.0), ("bad", 5.0)],
                               "order_date string, sales double")
    rows = kpis.sales_trend(df).collect()
    assert [(r.month, r.sales) for r in rows] == [("2020-01", 1.0), ("2020-03", 2.0)]


def test_top_reason_is_na_when_absent_or_all_null(spark):
    base = spark.createDataFrame([(1, 10.0, 3), (0, 20.0, 5)],
                                 "churn_value long, monthly_charges double, tenure_months long")
    assert kpis.churn_kpis(base, reason=None).first().top_churn_reason == "N/A"
    nulls = base.withColumn("churn_reason", F.lit(None).cast("string"))
    assert kpis.churn_kpis(nulls).first().top_churn_reason == "N/A"


def test_discount_loss_rule_is_strict(spark):
    df = spark.createDataFrame([(0.4, -1.0, "a"), (0.5, 0.0, "a"), (0.41, -1.0, "b")],
                               "discount double, profit double, category string")
    rows = insights.sales_insights(df).collect()
    assert rows[0].rule == "discount_loss" and rows[0].value == 1.0
    assert [r.seq for r in rows] == [1, 2, 3]


def test_best_and_worst_category_by_mean(spark):
    df = spark.createDataFrame([(0.0, 3.0, "a")] * 3 + [(0.0, 5.0, "b")],
                               "discount double, profit double, category string")
    rows = {r.rule: r for r in insights.sales_insights(df).collect()}
    assert "discount_loss" not in rows
    assert rows["best_category"].subject == "b"
    assert rows["worst_category"].subject == "a"
    assert rows["best_category"].seq == 1


def test_churn_level_at_the_limit_is_not_a_warning(spark):
    df = spark.createDataFrame([(1, "m"), (0, "m"), (0, "y"), (0, "y")],
                               "churn_value long, contract string")
    rows = insights.churn_insights(df, payment=None).collect()
    assert rows[0].rule == "churn_level" and rows[0].severity == "ok"
    assert rows[0].value == 25.0
    assert [r.rule for r in rows] == ["churn_level", "riskiest_contract"]
    assert rows[1].subject == "m"


def test_values_on_the_band_or_without_forecast_are_not_anomalies(spark):
    series = spark.createDataFrame(
        [(datetime.date(2020, 1, 1), 10.0), (datetime.date(2020, 2, 1), 20.0)],
        "ds date, y double")
    fc = spark.createDataFrame([(datetime.date(2020, 1, 1), 8.0, 6.0, 10.0)],
                               "ds date, yhat double, yhat_lower double, yhat_upper double")
    rows = forecast.detect_anomalies(series, fc).orderBy("ds").collect()
    assert [r.anomaly for r in rows] == [False, False]


def test_linear_forecast_recovers_a_line_and_continues_it(spark):
    months = [datetime.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(10)]
    series = spark.createDataFrame([(d, 5.0 + 2.0 * i) for i, d in enumerate(months)],
                                   "ds date, y double")
    out = forecast.linear_forecast(series, periods=3).orderBy("ds").collect()
    assert len(out) == 13
    assert abs(out[-1].yhat - (5.0 + 2.0 * 12)) < 1e-9
    assert all(abs(r.yhat_upper - r.yhat) < 1e-6 for r in out)


def test_single_month_series_has_no_forecast(spark):
    series = spark.createDataFrame([(datetime.date(2020, 1, 1), 3.0)], "ds date, y double")
    out = forecast.linear_forecast(series, periods=2).collect()
    assert len(out) == 3 and all(r.yhat is None for r in out)


def test_question_routing(spark):
    # made-up questions for the test
    df = spark.createDataFrame(
        [(1, "hello"), (2, "TENURE"), (3, "membership churn"), (4, None), (5, "  "),
         (6, "région"), (7, "Orders by Region")], "question_id long, question string")
    out = {r.question_id: r.route for r in questions.route_questions(df).collect()}
    assert out == {1: "super", 2: "churn", 3: "both", 4: None, 5: "super", 6: "super",
                   7: "super"}
