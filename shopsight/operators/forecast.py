"""Monthly sales series, forecasts and anomaly flags, for one series or many.

Every operator takes ``keys``: the columns that identify a series (for
example region and category). ``keys=()`` is the single whole-table series.
Fact rows are reduced to one row per (series, month) by a partial aggregate
before anything else happens, so all later steps work on a table whose size
is bounded by series x months, and each step is a grouped aggregate or a join
on the series keys, never a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import q
from shopsight.operators.kpis import monthly_totals

# z-score of the 90th percentile of the standard normal: an 80% central band.
Z_80 = 1.2816


SERIES = "_series"


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The frame and its series keys; the single series gets a constant key so
    that per-series steps stay equi-joins and grouped aggregates."""
    if keys:
        return df, list(keys)
    return df.withColumn(SERIES, F.lit(0)), [SERIES]


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(SERIES) if SERIES in df.columns else df


def monthly_series(df: DataFrame, keys: Sequence[str] = (), measure: str = "sales",
                   date_col: str = "order_date", drop_null_keys: bool = True) -> DataFrame:
    """(keys..., ds, y): y is the month's sum of non-null ``measure`` for rows
    whose date parses; ds is the first day of the month; gaps stay gaps."""
    keys = list(keys)
    if keys and drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & q(k).isNotNull()
        df = df.where(cond)
    return monthly_totals(df, measure, date_col, keys, out="y")


def future_calendar(series: DataFrame, keys: Sequence[str] = (), periods: int = 6) -> DataFrame:
    """(keys..., ds, is_future): every observed month plus the ``periods``
    month starts after each series' last observed month."""
    keys = list(keys)
    history = series.select(*keys, "ds", F.lit(False).alias("is_future"))
    if periods <= 0:
        return history
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"),
                         "_last").select(
        *keys, F.add_months("_last", F.col("_k")).alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)





def linear_forecast(series: DataFrame, keys: Sequence[str] = (), periods: int = 6,
                    z: float = Z_80, season_min_months: int = 24) -> DataFrame:
    """Least-squares trend on the month number t (months since the series'
    first month), plus the mean residual of each calendar month when the
    series has at least ``season_min_months`` months, with a normal band of
    +/- z sample standard deviations of the fitted residuals.

    Returns (keys..., ds, yhat, yhat_lower, yhat_upper) for every observed
    month and the ``periods`` following month starts. A series with fewer than
    two months gets NULL forecasts.
    """
    series, keys = _keyed(series, keys)
    first = series.groupBy(*keys).agg(F.min("ds").alias("_first"), F.count(F.lit(1)).alias("_n"))
    obs = (series.join(first, keys, "inner")
           .withColumn("_t", _month_index(F.col("ds")) - _month_index(F.col("_first")))
           .withColumn("_m", F.month("ds")))
    fit = obs.groupBy(*keys).agg(
        F.regr_slope("y", "_t").alias("_b"), F.regr_intercept("y", "_t").alias("_a"))
    trend = F.col("_a") + F.col("_b") * F.col("_t")
    resid = (obs.join(fit, keys, "inner")
             .withColumn("_r", F.col("y") - trend))
    season = (resid.where(F.col("_n") >= season_min_months)
              .groupBy(*keys, "_m").agg(F.avg("_r").alias("_s")))
    fitted = (resid.join(season, keys + ["_m"], "left")
              .withColumn("_yhat", trend + F.coalesce(F.col("_s"), F.lit(0.0))))
    spread = fitted.groupBy(*keys).agg(F.stddev_samp(F.col("y") - F.col("_yhat")).alias("_sd"))
    horizon = (future_calendar(series, keys, periods).join(first, keys, "inner")
               .withColumn("_t", _month_index(F.col("ds")) - _month_index(F.col("_first")))
               .withColumn("_m", F.month("ds")))
    out = (horizon.join(fit, keys, "inner").join(spread, keys, "inner")
           .join(season, keys + ["_m"], "left"))
    usable = (F.col("_n") >= 2) & F.col("_b").isNotNull()
    yhat = F.when(usable, trend + F.coalesce(F.col("_s"), F.lit(0.0)))
    band = F.when(usable, F.lit(z) * F.col("_sd"))
    return _unkeyed(out.select(*keys, "ds", yhat.alias("yhat"),
                               (yhat - band).alias("yhat_lower"),
                               (yhat + band).alias("yhat_upper")))


def join_actual_forecast(series: DataFrame, forecast: DataFrame,
                         keys: Sequence[str] = ()) -> DataFrame:
    """Left equi-join of actual months to forecast rows on (keys, ds): one row
    per observed month; future months have no actual and drop out."""
    keys = list(keys)
    return series.join(forecast.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper"),
                       keys + ["ds"], "left")


def detect_anomalies(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join of actual months to the forecast; ``anomaly`` is true when y
    lies strictly outside the band. A month without a forecast is not flagged."""
    keys = list(keys)
    merged = join_actual_forecast(series, forecast, keys)
    outside = (F.col("y") < F.col("yhat_lower")) | (F.col("y") > F.col("yhat_upper"))
    return merged.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper",
                         F.coalesce(outside, F.lit(False)).alias("anomaly"))


def forecast_points(forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., date, forecasted_sales) for every forecast row with a value,
    history included."""
    return (forecast.where(F.col("yhat").isNotNull())
            .select(*keys, F.col("ds").alias("date"), F.col("yhat").alias("forecasted_sales")))


def actual_vs_forecast(merged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Long form of actual and forecast per month: (keys..., ds, type, sales)
    with type 'y' or 'yhat'; NULL values are kept as rows."""
    keys = list(keys)
    return (merged.select(*keys, "ds", "y", "yhat")
            .unpivot(keys + ["ds"], ["y", "yhat"], "type", "sales")
            .orderBy(*keys, "ds", "type"))


def anomaly_findings(merged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One finding per anomalous month, numbered by month within each series:
    severity 'high' above the band, 'low' below it.

    The input has one row per series and month, so the numbering window works
    on at most (months) rows per series.
    """
    merged, keys_in = _keyed(merged, keys)
    flagged = merged.where(F.col("anomaly"))
    month = F.date_format("ds", "yyyy-MM")
    above = F.col("y") > F.col("yhat_upper")
    order = Window.partitionBy(*keys_in).orderBy("ds")
    return flagged.select(
        *list(keys),
        F.row_number().over(order).cast("int").alias("seq"),
        F.lit("sales_anomaly").alias("rule"),
        F.when(above, F.lit("high")).otherwise(F.lit("low")).alias("severity"),
        month.alias("subject"),
        F.col("y").cast("double").alias("value"),
        F.format_string("Sales of %s (%.2f) fall %s the forecast band [%.2f, %.2f].",
                        month, F.bround("y", 2),
                        F.when(above, F.lit("above")).otherwise(F.lit("below")),
                        F.bround("yhat_lower", 2), F.bround("yhat_upper", 2)).alias("message"))
