"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "cleaned_lines", "problem_terms", "load_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e12 else f
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def rows(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, columns_only: bool = False) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB); also asserts equal column names."""
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = rows(df.collect())
    want = rows(expected)
    return got - want, want - got
