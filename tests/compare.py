"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("service_log_records", "audit_log_records", "jmx_records", "topic_routes")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in order) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference."""
    got = spark_rows(spark_df)
    want = duck_rows(con, sql, spark_df.columns)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark rows {sum(got.values())}, oracle rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in oracle: {missing}")
