"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import Row

TABLES = ("snapshot_lines", "page_captures", "cutoffs", "rankings", "colleges",
          "academic_programs", "trend_requests")
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form: floats rounded, rows and structs as tuples, lists as tuples."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    return v


def rows_of(df) -> list:
    return [norm(r) for r in df.collect()]


def sorted_rows(rows: list) -> list:
    return sorted(rows, key=repr)
