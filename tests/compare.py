"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["purchases", "menu", "members", "customer_orders", "runner_orders", "pizza_names",
          "plans", "subscriptions", "regions", "customer_nodes", "customer_transactions",
          "weekly_sales", "pizza_recipes", "pizza_toppings", "pizza_prices", "runners"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, data_dir: str, sql: str, *, allow_empty: bool = False):
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    g, e = normalise(got), normalise(expected)
    if not allow_empty:
        assert e, "the SQL answer has no rows, so the comparison would prove nothing"
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
