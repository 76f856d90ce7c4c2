"""Row comparison between Spark results and DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("client_export", "transaction_export", "branch_registry")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (decimal.Decimal, dt.date, dt.datetime, str, int, bool)) or v is None:
        return v
    return str(v)


def _key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df: DataFrame, con, sql: str, name: str = "") -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
