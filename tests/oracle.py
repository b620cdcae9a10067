"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from crashlens.sources.tables import CRASH_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CRASH_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return float(value)
    return value


def rows_of_spark(frame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in frame.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(frame, con, sql: str) -> None:
    got = rows_of_spark(frame)
    want = rows_of_sql(con, sql)
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
            f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
        )
