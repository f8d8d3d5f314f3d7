"""Grouped aggregates shared by the summary, profile and analysis tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import ITEM_SEP, count_label, value_text


def _items_text(items: Column, label_of) -> Column:
    return F.concat_ws(ITEM_SEP, F.transform(items, label_of))


def value_histogram(df: DataFrame, key: str, value: str, out: str, weight: str | None = None) -> DataFrame:
    """Per key, 'value(count)' items of its distinct non-NULL values in
    ascending value order, joined by ' | '; '' when every value is NULL.

    ``weight`` names a pre-counted column; without it every row counts 1.
    Values are counted per (key, value) first, so a hot key only brings its
    distinct values, not its rows, to the final collect.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.groupBy(key, value).agg(n.alias("_n"))
    return counted.groupBy(key).agg(
        _items_text(
            F.array_sort(
                F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
            ),
            lambda s: count_label(value_text(s["v"]), s["n"]),
        ).alias(out)
    )


def frequency_list(
    df: DataFrame, key: str, item: str, out: str, weight: str | None = None
) -> DataFrame:
    """Per key, 'item(count)' for each distinct non-NULL item, most frequent
    first and ties by item (code point order), joined by ' | '.

    ``weight`` names a pre-counted column; without it every row counts 1.
    Items are counted per (key, item) before the per-key collect.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.groupBy(key, item).agg(n.alias("_n"))
    return counted.groupBy(key).agg(
        _items_text(
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col(item).isNotNull(),
                        F.struct((-F.col("_n")).alias("k"), F.col(item).alias("t"), F.col("_n").alias("n")),
                    )
                )
            ),
            lambda s: count_label(s["t"], s["n"]),
        ).alias(out)
    )


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0 (not NULL) over no rows."""
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def conditional_sum(predicate: Column, c: Column | str) -> Column:
    """Sum of ``c`` over the rows where ``predicate`` holds, else 0."""
    col = F.col(c) if isinstance(c, str) else c
    return sum_or_zero(F.when(predicate, col).otherwise(F.lit(0)))


def first_last_counts(
    df: DataFrame, entity: str, period: str, first_name: str, last_name: str
) -> tuple[DataFrame, DataFrame]:
    """Per entity its first and last non-NULL period, then the number of
    entities whose first (and, separately, last) period is each period."""
    spans = df.groupBy(entity).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))
    firsts = spans.groupBy(F.col("_first").alias(period)).agg(F.count(F.lit(1)).alias(first_name))
    lasts = spans.groupBy(F.col("_last").alias(period)).agg(F.count(F.lit(1)).alias(last_name))
    return firsts.where(F.col(period).isNotNull()), lasts.where(F.col(period).isNotNull())


def counts_by(df: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Row count per key combination (NULL keys form their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
