"""Monthly sales forecasting reports over a folder holding ``order_lines``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import backtest, forecast, seasonal_model
from shopsight.session import build_session, cut_lineage
from shopsight.sources.tables import order_lines

REGION_CATEGORY = ["region", "category"]


def _series(spark: SparkSession, folder: str) -> DataFrame:
    # The series is tiny (one row per month) but costs a full scan of the
    # order lines; the forecast reads it in several branches, so it is
    # materialised once in the shared checkpoint folder.
    return cut_lineage(forecast.monthly_series(order_lines(spark, folder)))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """(ds, y): monthly sales for lines whose order date parses."""
    return _series(spark, folder)


def future_calendar(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Observed months plus the next six month starts."""
    return forecast.future_calendar(_series(spark, folder), periods=periods)


def forecast_sales_linear(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Linear trend plus calendar-month effects with an 80% band."""
    return forecast.linear_forecast(_series(spark, folder), periods=periods)


def _linear_merged(spark: SparkSession, folder: str) -> DataFrame:
    series = _series(spark, folder)
    return forecast.detect_anomalies(series, forecast.linear_forecast(series))


def join_actual_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Actual months left-joined to the linear forecast (future months drop out)."""
    series = _series(spark, folder)
    return forecast.join_actual_forecast(series, forecast.linear_forecast(series))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Actual months joined to the linear forecast, flagged outside its band."""
    return _linear_merged(spark, folder)


def forecast_points(spark: SparkSession, folder: str) -> DataFrame:
    """(date, forecasted_sales) of the linear forecast, for charting."""
    return forecast.forecast_points(forecast.linear_forecast(_series(spark, folder)))


def actual_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and forecast sales per month in long form, for an overlay chart."""
    return forecast.actual_vs_forecast(_linear_merged(spark, folder))


def anomaly_findings(spark: SparkSession, folder: str) -> DataFrame:
    """One finding per month outside the linear forecast's band."""
    return forecast.anomaly_findings(_linear_merged(spark, folder))


def forecast_by_region_category(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Linear forecast of every (region, category) series in one job."""
    series = cut_lineage(forecast.monthly_series(order_lines(spark, folder), REGION_CATEGORY))
    return forecast.linear_forecast(series, REGION_CATEGORY, periods)


def forecast_sales(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Trend-plus-yearly-season forecast of monthly sales, history and future."""
    return seasonal_model.trend_season_forecast(_series(spark, folder), periods=periods)


def forecast_accuracy_backtest(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Percentage error of both forecasts, had they been made in every past month, and which one was closer.

    One row per horizon for the whole table (no region and category) and for
    every region and category.
    """
    parts = cut_lineage(forecast.monthly_series(order_lines(spark, folder), REGION_CATEGORY, drop_null_keys=False))
    whole = parts.groupBy("ds").agg(F.sum("y").alias("y")).select(
        *[F.lit(None).cast("string").alias(k) for k in REGION_CATEGORY], "ds", "y")
    series = whole.union(parts.where("region is not null and category is not null"))
    return backtest.accuracy(backtest.rolling_forecasts(series, REGION_CATEGORY, periods), REGION_CATEGORY)


def forecast_anomaly_job(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Trend-plus-season forecast six months ahead, then the months outside
    its 80% band flagged: (ds, y, yhat, yhat_lower, yhat_upper, anomaly)."""
    series = _series(spark, folder)
    fitted = seasonal_model.trend_season_forecast(series, periods=periods)
    return forecast.detect_anomalies(series, fitted)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Forecast monthly sales and flag anomalies.")
    parser.add_argument("source", help="folder with order_lines.parquet")
    parser.add_argument("output", help="folder that receives forecast and anomalies")
    parser.add_argument("--periods", type=int, default=6)
    args = parser.parse_args(argv)
    spark = build_session("shopsight-forecast")
    series = _series(spark, args.source)
    fitted = seasonal_model.trend_season_forecast(series, periods=args.periods)
    fitted.write.mode("overwrite").parquet(f"{args.output}/forecast")
    merged = forecast.detect_anomalies(series, spark.read.parquet(f"{args.output}/forecast"))
    merged.write.mode("overwrite").parquet(f"{args.output}/anomalies")


if __name__ == "__main__":
    main()
