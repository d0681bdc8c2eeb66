"""Trend-plus-yearly-season forecast, fitted separately for every series.

The model is the additive one of Taylor and Letham, "Forecasting at Scale"
(2018): a piecewise-linear trend whose slope may change at up to 25 points in
the first 80% of the history (Laplace prior on the changes), plus yearly
Fourier terms of order 10 (normal prior) when the history spans two years,
plus normal noise. It is fitted per series by maximum a posteriori estimation
with iteratively reweighted ridge regression; the band is the normal
approximation of the noise plus future trend-change uncertainty.

Spark reduces the fact table to one row per (series, month) first; only those
rows travel to Python, one ``applyInPandas`` group per series, so thousands of
series are fitted in parallel and no group is larger than its month count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.forecast import SERIES, Z_80

# Model settings (the published defaults for this model).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
YEARLY_ORDER = 10
YEARLY_PERIOD_DAYS = 365.25
TREND_PRIOR_SCALE = 5.0


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.cos(angles), np.sin(angles)])


def fit_predict(ds: np.ndarray, y: np.ndarray, future: np.ndarray, z: float = Z_80,
                iterations: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one series and predict at ``future`` dates (numpy datetime64[D]).

    Returns (yhat, lower, upper); all NaN when the series has fewer than two
    observations.
    """
    n_out = len(future)
    nan = np.full(n_out, np.nan)
    if len(y) < 2:
        return nan, nan.copy(), nan.copy()
    order = np.argsort(ds)
    ds, y = ds[order], y[order].astype(float)
    day0 = ds[0].astype("int64")
    days = ds.astype("int64") - day0
    span = float(days[-1]) if days[-1] > 0 else 1.0
    t = days / span
    t_out = (future.astype("int64") - day0) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    hist = int(np.floor(len(y) * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.zeros(0)

    yearly = days[-1] >= 2 * YEARLY_PERIOD_DAYS

    def design(tt, dd):
        cols = [np.ones_like(tt), tt]
        if len(cps):
            cols.append(np.maximum(tt[:, None] - cps[None, :], 0.0))
        if yearly:
            cols.append(_fourier(dd, YEARLY_PERIOD_DAYS, YEARLY_ORDER))
        return np.column_stack([np.atleast_2d(c).reshape(len(tt), -1) for c in cols])

    x = design(t, days.astype(float))
    x_out = design(t_out, (future.astype("int64") - day0).astype(float))
    p = x.shape[1]
    cp_slice = slice(2, 2 + len(cps))
    season_slice = slice(2 + len(cps), p)

    sigma2 = max(float(np.var(ys)), 1e-6)
    w = np.zeros(p)
    for _ in range(iterations):
        penalty = np.zeros(p)
        penalty[0:2] = sigma2 / TREND_PRIOR_SCALE ** 2
        if len(cps):
            # Laplace prior as a reweighted ridge: |d| ~ d^2 / (2 |d_prev|).
            prev = np.maximum(np.abs(w[cp_slice]), 1e-6)
            penalty[cp_slice] = sigma2 / (CHANGEPOINT_PRIOR_SCALE * prev)
        if yearly:
            penalty[season_slice] = sigma2 / SEASONALITY_PRIOR_SCALE ** 2
        a = x.T @ x + np.diag(penalty)
        w_new = np.linalg.solve(a, x.T @ ys)
        resid = ys - x @ w_new
        sigma2 = max(float(resid @ resid) / len(ys), 1e-12)
        done = np.max(np.abs(w_new - w)) < 1e-10
        w = w_new
        if done:
            break

    yhat = x_out @ w
    deltas = w[cp_slice]
    mean_abs_change = float(np.mean(np.abs(deltas))) if len(deltas) else 0.0
    horizon = np.maximum(t_out - 1.0, 0.0)
    trend_var = 2.0 * max(len(cps), 1) * mean_abs_change ** 2 * horizon ** 3 / 3.0
    sd = np.sqrt(sigma2 + trend_var)
    return yhat * scale, (yhat - z * sd) * scale, (yhat + z * sd) * scale


def _month_starts_after(last: np.datetime64, periods: int) -> np.ndarray:
    month = last.astype("datetime64[M]")
    return (month + np.arange(1, periods + 1)).astype("datetime64[D]")


def trend_season_forecast(series: DataFrame, keys: Sequence[str] = (), periods: int = 6,
                          z: float = Z_80) -> DataFrame:
    """(keys..., ds, yhat, yhat_lower, yhat_upper) for each series' observed
    months and the ``periods`` month starts after its last one."""
    keys = list(keys)
    work = series if keys else series.withColumn(SERIES, F.lit(0))
    group = keys if keys else [SERIES]
    fields = [work.schema[k] for k in group]
    schema = T.StructType(fields + [
        T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType())])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        ds = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]")
        y = pdf["y"].astype(float).to_numpy()
        future = np.concatenate([np.sort(ds), _month_starts_after(ds.max(), periods)])
        yhat, lo, hi = fit_predict(ds, y, future, z)
        out = pd.DataFrame({"ds": pd.to_datetime(future).date, "yhat": yhat,
                            "yhat_lower": lo, "yhat_upper": hi})
        for k in group:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[k for k in group] + ["ds", "yhat", "yhat_lower", "yhat_upper"]]

    result = work.select(*group, "ds", "y").groupBy(*group).applyInPandas(fit_group, schema)
    return result.drop(SERIES) if not keys else result
