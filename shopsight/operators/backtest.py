"""How well forecasts would have done: both models refitted at every past month.

A month can be an origin once its series has enough months. Nothing after the
origin takes part in a fit. The linear model is refitted from running sums, so
an origin costs the same however long its history is; the trend-plus-season
model is fitted anew, and origins rather than series are dealt over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.seasonal_model import fit_predict
from shopsight.session import cut_lineage

#: Fits of the trend-plus-season model in one task.
FITS = 16


def rolling_forecasts(series: DataFrame, keys: Sequence[str] = (), periods: int = 6, least_months: int = 24) -> DataFrame:
    """(keys..., origin, horizon, y, linear, seasonal) of every later month that was observed and isn't zero.

    ``series`` has (keys..., ds, y), one row per observed month. An origin is a
    month that is at least the ``least_months``-th of its series, and horizons
    are 1 to ``periods`` calendar months after it. Keys may be null.
    """
    months = series.select(*keys, "ds", F.col("y").cast("double").alias("y"), (F.year("ds") * 12 + F.month("ds") - 1).alias("month"))
    # Ordered windows hold one row per month of a series.
    whole = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("month")
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.col("month") - F.col("first")
    months = months.withColumn("first", F.min("month").over(so_far)).withColumn("t", t.cast("double"))

    def sums(where=None) -> Column:
        terms = {"n": F.lit(1.0), "t": F.col("t"), "tt": F.col("t") * F.col("t"), "y": F.col("y"), "ty": F.col("t") * F.col("y")}
        return F.struct(*[F.coalesce(F.sum(x if where is None else F.when(where, x)).over(so_far), F.lit(0.0)).alias(k)
                          for k, x in terms.items() if where is None or k in "nty"])

    ahead = range(1, periods + 1)
    origins = months.select(
        *keys, "ds", "month", "t", sums().alias("all"), F.array(*[sums(F.col("month") % 12 == m) for m in range(12)]).alias("own"),
        F.array(*[F.max("y").over(whole.rangeBetween(h, h)) for h in ahead]).alias("y"),
        F.collect_list(F.struct("ds", "y")).over(so_far).alias("history"))
    origins = origins.where((F.col("all.n") >= least_months) & F.exists("y", lambda y: F.coalesce(y != 0, F.lit(False))))

    a = F.col("all")
    origins = origins.withColumn("slope", F.try_divide(a["n"] * a["ty"] - a["t"] * a["y"], a["n"] * a["tt"] - a["t"] * a["t"]))
    origins = origins.withColumn("level", (a["y"] - F.col("slope") * a["t"]) / a["n"])

    def linear(h: int) -> Column:
        own = F.col("own")[(F.col("month") + h) % 12]
        season = F.try_divide(own["y"] - F.col("level") * own["n"] - F.col("slope") * own["t"], own["n"])
        return F.col("level") + F.col("slope") * (F.col("t") + h) + F.coalesce(season, F.lit(0.0))

    origins = cut_lineage(origins.select(*keys, F.col("ds").alias("origin"), "y", F.array(*map(linear, ahead)).alias("linear"), "history"))
    tasks = max(1, -(-origins.count() // FITS))
    kept = origins.drop("history")
    fitted = origins.repartition(tasks, *keys, "origin").mapInPandas(
        lambda frames: seasonal(frames, periods), T.StructType([*kept.schema, T.StructField("seasonal", T.ArrayType(T.DoubleType()))]))
    return fitted.select(*keys, "origin", F.posexplode(F.arrays_zip("y", "linear", "seasonal")).alias("horizon", "x")).select(
        *keys, "origin", (F.col("horizon") + 1).alias("horizon"), "x.*").where("y <> 0")


def seasonal(frames: Iterator[pd.DataFrame], periods: int) -> Iterator[pd.DataFrame]:
    """Replace each origin's history by the trend-plus-season forecast that follows from it."""
    for frame in frames:
        found = []
        for history in frame.pop("history"):
            ds = np.array([x["ds"] for x in history], "datetime64[D]")
            after = (ds.max().astype("datetime64[M]") + np.arange(1, periods + 1)).astype("datetime64[D]")
            found.append(fit_predict(ds, np.array([x["y"] for x in history], float), after)[0])
        yield frame.assign(seasonal=found)


def accuracy(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean absolute percentage error of both models per series and horizon, and the better one ('linear' on a tie)."""
    error = lambda model: (F.avg(F.abs(F.col("y") - F.col(model)) / F.abs("y")) * 100).alias(f"{model}_mape")
    return forecasts.groupBy(*keys, "horizon").agg(
        F.count("*").alias("n_forecasts"), error("linear"), error("seasonal")).withColumn(
        "better_model", F.when(F.col("seasonal_mape") < F.col("linear_mape"), "seasonal").otherwise("linear"))
