"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("realms", "exported_users", "ldif_lines", "usage_events", "report_requests", "access_log", "site_files")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sorted_rows(rows, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)


def assert_same(spark_df, con, sql):
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = [dict(zip(columns, r)) for r in cur.fetchall()]
    assert sorted(spark_df.columns) == sorted(columns)
    got = sorted_rows(spark_df.collect(), columns)
    want = sorted_rows(expected, columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing={missing} extra={extra}")
