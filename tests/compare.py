"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "land_files", "land_carriers", "land_warehouses", "land_suppliers", "land_inventory",
    "land_shipments", "land_orders", "ingest_ledger",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, bool) and not isinstance(v, int):
        return round(float(v), 2)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6, abs_: float = 0.02):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)
