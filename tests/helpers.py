"""Comparison helpers: run SQL in DuckDB over the bank tables and compare
result sets with a relative tolerance on floating-point values."""

import math
import os

import duckdb
import pandas as pd

from ledgerlens.sources.schemas import BANK_TABLES


def duck(directory: str, sql: str, tables=BANK_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    return v


def _equal(a, b, rel=1e-9, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key, columns=None, rel=1e-9):
    columns = list(columns or expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    assert len(actual) == len(expected), f"rows: {len(actual)} != {len(expected)}"
    a = actual[columns].copy()
    e = expected[columns].copy()
    for frame in (a, e):
        for k in key:
            frame[k] = frame[k].map(lambda v: str(_norm(v)))
    a = a.sort_values(list(key)).reset_index(drop=True)
    e = e.sort_values(list(key)).reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in columns:
            if not _equal(a.at[i, c], e.at[i, c], rel=rel):
                bad.append((tuple(a.loc[i, list(key)]), c, a.at[i, c], e.at[i, c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
