"""Order-insensitive comparison of Spark results with DuckDB reference answers."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["paper_records", "taxonomy_pages", "taxonomy_files", "author_lookups"]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())
    return columns, rows


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {missing}\nextra {extra}"
