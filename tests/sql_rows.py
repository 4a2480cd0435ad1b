"""Compares a job's rows with an SQL statement of its result, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("field_sites", "weather_responses", "sensor_readings", "image_files", "image_relisting",
          "retry_responses", "image_thumbnails")


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return round(f, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, tuple) else str(v))
                 for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck_rows(tables_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same_rows(df, sql: str, tables_dir: str, tol: float = 1e-9):
    """Spark result equals the SQL result as a multiset, floats compared within ``tol``."""
    got = normalize([tuple(r) for r in df.collect()])
    exp_rows, exp_cols = duck_rows(tables_dir, sql)
    assert list(df.columns) == exp_cols, (df.columns, exp_cols)
    exp = normalize(exp_rows)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
