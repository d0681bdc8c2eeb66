"""The bucketed ranking path that large groups take, forced on small data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from shopsight.functions.stats import exact_quantiles


@pytest.mark.parametrize("rows", [500_000, 40, 1])
def test_quantiles_equal_numpy_however_far_they_are_narrowed(spark, rows):
    rng = random.Random(11)
    values = [round(rng.gauss(0, 10), 1) for _ in range(3000)] + [5.0] * 1500 + [None] * 7
    df = spark.createDataFrame([(v, v * 2 if v is not None else None) for v in values],
                               "a double, b double").repartition(6)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {(r.column_name, r.prob): r.quantile
           for r in exact_quantiles(df, ["a", "b"], probs, rows_per_task=rows).collect()}
    clean = np.array([v for v in values if v is not None])
    for p in probs:
        assert got[("a", p)] == pytest.approx(float(np.quantile(clean, p)), abs=1e-9)
        assert got[("b", p)] == pytest.approx(float(np.quantile(clean * 2, p)), abs=1e-9)


@pytest.mark.parametrize("rows", [100, 1])
def test_quantiles_among_ties_and_extremes(spark, rows):
    columns = {"two": [0.0] * 500 + [1.0] * 501, "far": [-1e300, float("inf"), float("-inf"), 3.0] * 200, "one": [7.0], "none": [None],
               "skewed": [1.0] * 900 + [1.0 + i * 1e-9 for i in range(100)]}
    df = spark.createDataFrame([tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(1001)],
                               ", ".join(f"{c} double" for c in columns))
    got = {(r.column_name, r.prob): (r.quantile, r.n) for r in exact_quantiles(df, list(columns), [0.0, 0.5, 0.9, 1.0], rows).collect()}
    assert {c for c, _ in got} == columns.keys() - {"none"}
    for (c, p), (value, n) in got.items():
        place = (len(columns[c]) - 1) * p
        low, high = sorted(columns[c])[int(np.floor(place))], sorted(columns[c])[int(np.ceil(place))]
        assert n == len(columns[c]) and value == pytest.approx(low if low == high else low + (place % 1) * (high - low), rel=1e-15)
