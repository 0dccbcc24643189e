"""Helpers that compare a job's DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, base: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, expected: list[tuple]):
    got = norm_rows([tuple(r) for r in df.collect()])
    want = norm_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
