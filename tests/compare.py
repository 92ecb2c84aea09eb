"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("lcd_files", "lcd_observations", "isd_history_lines", "run_requests")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def _close(x, y, tol: float) -> bool:
    if x == y:
        return True
    if tol and isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, tol) for a, b in zip(x, y))
    if tol and isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * 1.000001
    return False


def assert_same_rows(spark_df, expected: pd.DataFrame, last_place: float = 0.0) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got), key=key)
    b = sorted(rows_of(expected), key=key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, last_place)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
