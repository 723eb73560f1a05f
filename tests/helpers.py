"""Comparing Spark results with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def sf_dir(data_root: str, sf: str) -> str:
    return os.path.join(data_root, f"sf{sf}")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, f"{float(v):.9g}" if isinstance(v, decimal.Decimal) else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (5, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (6, repr([_norm(x) for x in v]))
    return (7, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str):
    got = normalize(spark_rows(df))
    want = normalize(duck_rows(con, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n  spark : {a}\n  duckdb: {b}"
