"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row, digits: int):
    return tuple((x is None, str(round(x, max(digits - 2, 0)) if isinstance(x, float) else x))
                 for x in row)


def _same(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0 ** -digits)
    return a == b


def assert_same_rows(actual: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                     digits: int = 6) -> int:
    """Rows of ``actual`` equal the rows of ``sql`` (same columns, any order)."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert sorted(actual.columns) == sorted(exp_cols), (actual.columns, exp_cols)
    got = [tuple(_norm(r[c], digits) for c in exp_cols) for r in actual.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in exp_rows]
    got.sort(key=lambda r: _key(r, digits))
    want.sort(key=lambda r: _key(r, digits))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b, digits) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
    return len(got)
