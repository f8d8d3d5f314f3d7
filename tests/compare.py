"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUTS = ("ratings", "tags", "movies", "links")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def canonical(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows."""
    cols, want = duckdb_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    got, exp = canonical(got_rows), canonical(want)
    if got == exp:
        return ""
    extra = list((got - exp).items())[:limit]
    missing = list((exp - got).items())[:limit]
    return f"rows spark={sum(got.values())} duckdb={sum(exp.values())}\n only spark: {extra}\n only duckdb: {missing}"
