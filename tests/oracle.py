"""Comparison of a query's Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("tick_messages", "landed_ticks", "vendor_quotes", "vendor_history", "users",
          "user_preferences", "watchlists", "watchlist_items")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def rows(values, places: int = 6):
    return [tuple(_norm(x, places) for x in r) for r in values]


def sort_key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def compare(df, con, sql: str, ordered: bool = False, places: int = 6, min_rows: int = 1):
    """Assert the Spark frame equals the SQL result (as a multiset, or in order)."""
    got = rows(df.collect(), places)
    want = rows(con.execute(sql).fetchall(), places)
    assert len(got) >= min_rows, "query returned too few rows to prove anything"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != sql {w}"
