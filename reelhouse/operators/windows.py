"""Window operators: recency ranks, running totals and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency_rank(df: DataFrame, entity: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number each entity's rows 1, 2, ... in ``order`` (NULL entity is one group)."""
    w = Window.partitionBy(entity).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def running_totals(df: DataFrame, order: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """Add cumulative sums over the whole table in ``order``.

    The window has no partition, so only use it after aggregating to a small
    grain such as years.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in sums.items():
        df = df.withColumn(out, F.sum(src).over(w))
    return df


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (unique ranks).

    Spark turns the rank filter into a per-partition group limit before the
    shuffle, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``, planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)
