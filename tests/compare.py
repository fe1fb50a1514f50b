"""Comparing Spark results with DuckDB results as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) > 2 ** 53 else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def assert_same_bag(spark_rows, duck_rows, columns, digits: int = 6, rel: float = 1e-7):
    """Equal bags of rows; floats match to a relative tolerance (sums may differ in order)."""
    a = normalise(spark_rows, digits)
    b = normalise(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    exact_a = sorted((tuple(_norm(v, 17) for v in r) for r in spark_rows), key=_key)
    exact_b = sorted((tuple(_norm(v, 17) for v in r) for r in duck_rows), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y or _close(exact_a[i], exact_b[i], rel), (
            f"row {i} differs\n spark {dict(zip(columns, exact_a[i]))}"
            f"\n sql   {dict(zip(columns, exact_b[i]))}")
