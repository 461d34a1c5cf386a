"""Comparison helpers: run a job's SQL in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ["auction_events", "event_messages", "suggestion_store", "result_writes",
          "metric_samples"]


def duckdb_rows(tables_dir: str, sql: str, columns: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    return v


def normalise(rows, keep_idx, digits=9):
    return Counter(tuple(_norm(r[i], digits) for i in keep_idx) for r in rows)


def assert_same_rows(df, tables_dir: str, sql: str, ignore=(), digits=9):
    """The DataFrame and the SQL give the same multiset of rows (``ignore`` columns aside)."""
    names, expected = duckdb_rows(tables_dir, sql)
    cols = [c for c in df.columns if c not in ignore]
    assert [c for c in names if c not in ignore] == cols, (names, df.columns)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    idx_e = [names.index(c) for c in cols]
    exp = [tuple(r[i] for i in idx_e) for r in expected]
    a = normalise(got, range(len(cols)), digits)
    b = normalise(exp, range(len(cols)), digits)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())}; "
            f"missing {missing}; extra {extra}")
