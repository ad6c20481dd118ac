"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["portals", "ingest_requests", "dataset_descriptors", "portal_pages", "staged_files",
          "catalog_entries", "lake_files", "orders", "lineitem", "customer", "part", "events", "documents"]


def duck(base_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (int, str, bytes)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(df, con, sql, columns=None):
    """Multiset difference (spark_only, duck_only) over ``columns`` (default: the DataFrame's)."""
    columns = columns or df.columns
    a, b = rows_of_spark(df, columns), rows_of_duck(con, sql, columns)
    return a - b, b - a
