"""Compare a Spark query with its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

from sluice.plans.expected_sql import expected_sql

TABLES = ["scada_readings", "station_payloads", "grid_pages", "work_orders", "asset_classes",
          "site_register"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns):
    return [tuple(_norm(r[c], 9) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], 9) for i in idx) for r in cur.fetchall()]


def assert_same_rows(df, data_dir: str, name: str, ordered: bool = False,
                     drop: tuple[str, ...] = ()) -> int:
    """Assert the query's rows equal the expected SQL's rows (as multisets or in order)."""
    columns = [c for c in df.columns if c not in drop]
    got = spark_rows(df, columns)
    con = duck_connection(data_dir)
    want = duck_rows(con, expected_sql(name), columns)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected rows\n"
            f"only in query: {only_got}\nonly in expected: {only_want}")
    return len(got)
