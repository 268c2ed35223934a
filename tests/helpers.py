"""Comparison helpers: order-insensitive, float-tolerant row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.9g}")
    return value


def rows_of(df) -> Counter:
    return Counter(norm(r) for r in df.collect())


def duck_rows(sql: str, folder: str, tables: list[str] | None = None) -> Counter:
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[:-8]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return Counter(norm(r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark: {only_a}\nonly reference: {only_b}"
