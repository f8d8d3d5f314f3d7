"""Rows by keys that may be NULL, and what two tables hold differently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose ``keys`` are those of some row of ``wanted``, NULL being equal to NULL."""
    named = wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys])
    return rows.join(named, same, "left_semi")


def row_changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row (table, row_count, new_rows, gone_rows); repeated rows match one to one, NULL equals NULL."""
    columns = after.columns
    both = after.withColumn("_side", F.lit(1)).unionByName(before.select(*columns).withColumn("_side", F.lit(-1)))
    rows = both.groupBy(*columns).agg(F.count_if(F.col("_side") == 1).alias("_now"), F.sum("_side").alias("_more"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return rows.agg(
        total(F.col("_now")).alias("row_count"), total(F.greatest("_more", F.lit(0))).alias("new_rows"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("gone_rows"),
    ).select(F.lit(table).alias("table"), "row_count", "new_rows", "gone_rows")
