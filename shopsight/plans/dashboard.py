"""One run that refreshes every output behind the sales and churn dashboard.

The raw exports are cleaned with the generic cleaning once and written; all
reports then read the written tables, so the cleaning statistics are computed
once and a lost executor only recomputes from the written copy. Each output
is written to ``<output>/<name>``, replacing the previous refresh.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import breakdowns, cleaning, forecast, insights, kpis, seasonal_model
from shopsight.session import build_session, run_folder
from shopsight.sources.tables import ORDER_LINES, TELCO_CUSTOMERS, order_lines, telco_customers


def refresh_dashboard(spark: SparkSession, source: str, output: str,
                      periods: int = 6) -> dict[str, str]:
    """Clean, then compute and write every dashboard output. Returns the
    written path of each output by name."""
    out = output.rstrip("/")
    paths: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> None:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path

    save(f"clean_{ORDER_LINES}", cleaning.basic_cleaning(order_lines(spark, source)))
    save(f"clean_{TELCO_CUSTOMERS}", cleaning.basic_cleaning(telco_customers(spark, source)))
    sales = spark.read.parquet(paths[f"clean_{ORDER_LINES}"])
    churn = spark.read.parquet(paths[f"clean_{TELCO_CUSTOMERS}"])

    save("sales_kpis", kpis.sales_kpis(sales))
    save("sales_trend", kpis.sales_trend(sales))
    save("profit_trend", kpis.profit_trend(sales))
    save("sales_insights", insights.sales_insights(sales))
    save("churn_kpis", kpis.churn_kpis(churn))
    save("churn_by_contract", kpis.churn_by_contract(churn))
    save("churn_by_payment", kpis.churn_by_payment(churn))
    save("churn_insights", insights.churn_insights(churn))
    save("profitability_by_dimension", breakdowns.profitability_by_dimension(sales))

    save("monthly_series", forecast.monthly_series(sales))
    series = spark.read.parquet(paths["monthly_series"])
    save("forecast", seasonal_model.trend_season_forecast(series, periods=periods))
    fitted = spark.read.parquet(paths["forecast"])
    save("anomalies", forecast.detect_anomalies(series, fitted))
    save("actual_vs_forecast",
         forecast.actual_vs_forecast(spark.read.parquet(paths["anomalies"])))
    return paths


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh into a fresh folder; one row per output with its row count."""
    paths = refresh_dashboard(spark, folder, run_folder(spark, "dashboard"))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("output"), "n_rows", F.lit(p).alias("path"))
             for name, p in paths.items()]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh the dashboard outputs.")
    parser.add_argument("source", help="folder with order_lines and telco_customers")
    parser.add_argument("output", help="folder that receives every dashboard output")
    parser.add_argument("--periods", type=int, default=6)
    args = parser.parse_args(argv)
    spark = build_session("shopsight-dashboard")
    for name, path in refresh_dashboard(spark, args.source, args.output, args.periods).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
