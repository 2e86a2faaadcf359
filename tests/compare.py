"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "profiles", "profile_csv_lines", "migration_settings", "column_catalog", "service_requests",
    "service_responses", "customer", "supplier", "orders", "lineitem", "events", "documents",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(folder: str, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra!r}; missing {missing!r}"
        )
