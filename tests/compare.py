"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDED_TABLES = ("topic_records", "order_records", "users_v1", "users_v2", "change_feed")


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, tables: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, sql: str, tables: str, show: int = 5) -> str:
    """Empty when the multisets of rows agree, else a short description."""
    cols, expected = duck_rows(sql, tables)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: sql {cols} spark {spark_df.columns}"
    got = spark_rows(spark_df)
    if got == expected:
        return ""
    missing = list((expected - got).elements())[:show]
    extra = list((got - expected).elements())[:show]
    return (f"rows differ: spark {sum(got.values())} sql {sum(expected.values())}\n"
            f"only in sql: {missing}\nonly in spark: {extra}")
