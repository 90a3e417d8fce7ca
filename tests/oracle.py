"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["car_train", "car_test", "car_feed", "member_predictions"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return float(f"{float(v):.6g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x)
                         if not isinstance(x, (list, tuple)) else x for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                          for x in r))


def assert_same(spark_df, root: str, sql: str, atol: float = 1e-6):
    left = spark_df.toPandas()
    right = duck(root, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=1e-5, abs_tol=atol), (ra, rb)
            else:
                assert x == y, (ra, rb)
