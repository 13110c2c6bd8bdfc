"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, rows


def assert_matches_sql(df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    """The Spark result and the SQL result hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s_count = Counter(tuple(r[i] for i in keep) for r in s_rows)
    d_count = Counter(tuple(r[i] for i in keep) for r in d_rows)
    only_spark = list((s_count - d_count).elements())[:5]
    only_duck = list((d_count - s_count).elements())[:5]
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_spark}; only in SQL: {only_duck}")
