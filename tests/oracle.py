"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "telco_customers", "churn_scores", "analyst_questions", "feed_lines")


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if isinstance(v, float):
            v = round(v, 4)
        if isinstance(v, datetime.datetime):
            v = v.date()
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(one(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (datetime.date, datetime.datetime)) and isinstance(
            b, (datetime.date, datetime.datetime)) and type(a) is not type(b):
        da = a.date() if isinstance(a, datetime.datetime) else a
        db = b.date() if isinstance(b, datetime.datetime) else b
        return da == db
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, sort: bool = True,
                rel: float = 1e-9, abs_: float = 1e-6, float_cols_round: int | None = None):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if sort:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            assert _close(va, vb, rel, abs_), f"{c}: {va!r} != {vb!r}\n{ra}\n{rb}"
