"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        return ("f", round(value, 9))
    if isinstance(value, (datetime, date)):
        return ("t", value.isoformat())
    return (type(value).__name__, value)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str:
    """Empty when the two results hold the same rows (as multisets) and columns."""
    cols, want = rows_of_duck(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark={df.columns} sql={cols}"
    got = rows_of_spark(df)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return ""
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return (f"spark rows={len(got)} sql rows={len(want)}\n only in spark: {extra}\n"
            f" only in sql: {missing}")
