"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("bars", "bar_updates", "bar_lines", "bar_resends", "lineitem")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", f"{v:.6g}")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, str(v))
    return tuple(k(v) for v in row)


def _close(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, con, sql: str):
    """Rows that differ between the DataFrame and the SQL, as a list of pairs."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    return [(a, b) for a, b in zip(left, right)
            if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
