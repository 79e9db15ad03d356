"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

TABLES = ["instruments", "instrument_changes", "inspections", "messages", "photo_store", "photo_catalog",
          "webhook_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).select(*cols).fetchall()),
                  key=repr)


def assert_same_as_sql(df, con, sql: str) -> None:
    got = rows_of(df)
    exp = sql_rows(con, sql, df.columns)
    assert len(got) == len(exp)
    assert got == exp
