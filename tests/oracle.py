"""Comparison of Spark results with independent DuckDB statements."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
from pyspark.sql import Row


def norm(v, digits: int = 4):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((norm(k, digits), norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized_rows(rows, digits: int = 4):
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(_coarse(r, digits)))


def _coarse(v, digits):
    if isinstance(v, float):
        return float(f"{v:.{digits}g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x, digits) for x in v)
    return v


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, root: str, sql: str, digits: int = 4):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized_rows(df.collect(), digits)
    want = normalized_rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w), (g, w)


def close(a, b) -> bool:
    """Equality with a relative tolerance for floating-point values."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b
