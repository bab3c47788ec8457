"""Shared test helpers: table folders and multiset comparison with DuckDB."""

from __future__ import annotations

import datetime
import decimal
import inspect
import math
import os
from collections import Counter

import duckdb

from tierflow.jobs import SQL_LOAD_TS, SQL_SPAN_END

TABLES = (
    "decision_feed",
    "decision_staging",
    "decision_raw",
    "decision_presentation",
    "decision_production",
    "duplicate_log",
    "load_cycles",
)


def data_folder(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_job(job, spark, folder):
    """Run a job with the load time that the SQL statements are written for, where it takes one."""
    known = {"load_ts": SQL_LOAD_TS, "upper": SQL_SPAN_END, "since": datetime.datetime(2024, 1, 12)}
    return job(spark, folder, **{k: v for k, v in known.items() if k in inspect.signature(job).parameters})


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("num", round(f, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    got, want = norm_rows(spark_rows), norm_rows(expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
