"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SIGNAL_TABLES = (
    "logs", "spans", "metric_points", "metric_series", "sketch_bins", "raw_lines",
    "otlp_batches", "alert_rules", "maintenance_windows", "alert_history", "server_logs",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SIGNAL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns, digits: int = 9) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i], digits) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _exact_part(v):
    if isinstance(v, float):
        return "~"
    if isinstance(v, tuple):
        return tuple(_exact_part(x) for x in v)
    return repr(v)


def _float_part(v):
    if isinstance(v, float):
        return (v,)
    if isinstance(v, tuple):
        return tuple(x for e in v for x in _float_part(e))
    return ()


def same(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    """Multisets equal up to a relative tolerance on floats.

    Rows are paired by their non-float fields, then by their float values in
    order, and floats compared with ``rel``.
    """
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    groups: dict = {}
    for side, rows in ((0, a), (1, b)):
        for row, n in rows.items():
            key = tuple(_exact_part(v) for v in row)
            groups.setdefault(key, ([], []))[side].extend([row] * n)
    for xs, ys in groups.values():
        if len(xs) != len(ys):
            return False
        xs = sorted(xs, key=lambda r: tuple(float("inf") if isinstance(f, str) else f for f in _float_part(r)))
        ys = sorted(ys, key=lambda r: tuple(float("inf") if isinstance(f, str) else f for f in _float_part(r)))
        if not all(_close(x, y, rel) for x, y in zip(xs, ys)):
            return False
    return True
