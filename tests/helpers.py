"""Comparison helpers: order-free multiset equality of Spark and DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("machines", "run_protocols", "logger_protocols", "recorder_readings", "logger_readings",
          "weighing_sheets", "ir_samples", "file_catalog")


def norm(v, digits: int = 6):
    if hasattr(v, "asDict"):
        v = v.asDict(True)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(x, digits) for x in r) for r in res.fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same(a: Counter, b: Counter, what: str = "") -> None:
    """Equal multisets, floats compared with a relative tolerance."""
    if a == b:
        return
    left = sorted(a.elements(), key=lambda r: repr(_coarse(r)))
    right = sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    raise AssertionError(f"{what}: {sum(a.values())} vs {sum(b.values())} rows; first only-left {only_a}; "
                         f"first only-right {only_b}")
