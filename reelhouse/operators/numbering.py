"""Row numbers over whole tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: numbers from 1 over all rows in the given order.

    Rows are dealt into ranges of the order, and each range is numbered by one
    task, after the rows of the ranges before.  ``df`` must be a stored table,
    as its ranges are measured first.
    """
    dealt = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size")).select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = dealt.withColumn("_inside", inside).join(sizes, "_range")
    return placed.withColumn(name, F.col("_before") + F.col("_inside")).select(*df.columns, name)
