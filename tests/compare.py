"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("vehicles", "drivers", "routes", "trips", "deliveries", "maintenance", "cities",
          "city_distances", "delivery_landing", "customers", "delivery_updates", "legacy_deliveries")


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("0",)
    return ("s", str(v))


def _sort_key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "n" else k for k in row)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, ignore=(), rel: float = 1e-9, ordered=False):
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    left = [tuple(_norm(r[i]) for i in keep) for r in spark_rows]
    right = [tuple(_norm(r[i]) for i in keep) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
