"""Backtests against refitting both models on shortened series."""

import datetime as dt
import random

import numpy as np

from shopsight.operators.backtest import accuracy, rolling_forecasts
from shopsight.operators.seasonal_model import fit_predict


def made_up():
    """Made-up monthly sales: a whole series without keys, one with gaps and a zero, one that is too short."""
    draw, rows = random.Random(4), []
    for region, months, gaps in ((None, 32, ()), ("West", 34, (5, 30)), ("East", 20, ())):
        for i in range(months):
            if i not in gaps:
                y = 0.0 if (region, i) == ("West", 31) else 1000 + 20 * i + 300 * (i % 12 == 11) + draw.random() * 50
                rows.append((region, dt.date(2020 + i // 12, i % 12 + 1, 1), y))
    return rows


def brute_force(rows):
    found = {}
    for region in {r[0] for r in rows}:
        own = sorted((d, y) for r, d, y in rows if r == region)
        month = [d.year * 12 + d.month for d, _ in own]
        for k in range(24, len(own) + 1):
            t, y = np.array(month[:k]) - month[0], np.array([y for _, y in own[:k]])
            slope, level = np.polyfit(t, y, 1)
            rest = y - level - slope * t
            for h in range(1, 7):
                if month[k - 1] + h in month and own[month.index(month[k - 1] + h)][1]:
                    at = month[k - 1] + h
                    same = [r for r, m in zip(rest, month) if m % 12 == at % 12]
                    after = np.array([dt.date((at - 1) // 12, (at - 1) % 12 + 1, 1)], "datetime64[D]")
                    found[region, own[k - 1][0], h] = (own[month.index(at)][1], level + slope * (at - month[0]) + (np.mean(same) if same else 0),
                                                       fit_predict(np.array([d for d, _ in own[:k]], "datetime64[D]"), y, after)[0][0])
    return found


def test_every_origin_is_fitted_on_its_past_alone(spark):
    series = spark.createDataFrame(made_up(), "region string, ds date, y double")
    forecasts = rolling_forecasts(series, ["region"])
    got = {(r.region, r.origin, r.horizon): (r.y, r.linear, r.seasonal) for r in forecasts.collect()}
    want = brute_force(made_up())
    assert got.keys() == want.keys() and {k[0] for k in got} == {None, "West"}
    for k in want:
        np.testing.assert_allclose(got[k], want[k], rtol=1e-6)

    table = {(r.region, r.horizon): r for r in accuracy(forecasts, ["region"]).collect()}
    for (region, horizon), r in table.items():
        own = [v for k, v in want.items() if (k[0], k[2]) == (region, horizon)]
        errors = [np.mean([abs(v[0] - v[i]) / abs(v[0]) for v in own]) * 100 for i in (1, 2)]
        np.testing.assert_allclose([r.linear_mape, r.seasonal_mape], errors, rtol=1e-5)
        assert r.n_forecasts == len(own) and r.better_model == ("seasonal" if errors[1] < errors[0] else "linear")
