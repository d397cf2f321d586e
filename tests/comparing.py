"""Comparison of a result with DuckDB running the reference SQL."""

from __future__ import annotations

import decimal
import math
import os


def normalize(value):
    """A hashable, comparable form of a result value."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=True))
    return value


def as_multiset(rows):
    from collections import Counter

    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for file in os.listdir(tables_dir):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, tables_dir: str, sql: str):
    got = as_multiset(df.collect())
    want = as_multiset(duckdb_rows(tables_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
