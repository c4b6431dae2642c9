"""Compares a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = [
    "pings",
    "route_files",
    "air_responses",
    "weather_responses",
    "probes",
    "probe_arrivals",
    "place_responses",
    "commit_log",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    """The Spark result equals the DuckDB result as a multiset of rows (floats to 6 places)."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    exp_rows = rel.fetchall()
    exp = [tuple(_norm(r[names.index(c)]) for c in cols) for r in exp_rows]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first differing row:\n spark    {g}\n expected {e}"
