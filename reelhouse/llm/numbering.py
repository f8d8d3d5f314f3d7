"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered in one piece, on average.
PIECE = 10_000


def numbered(df: DataFrame, group: str, name: str, rank: str | None = None, together: str | None = None) -> DataFrame:
    """``df`` with ``name``: gapless numbers from 0 within each value of ``group``.

    Rows of lower ``rank`` (a small integer column) come first; of equal rank,
    those with equal ``together`` (a hash that few rows share) follow each
    other.  ``df`` must be a stored table, as it is read twice.  Each group is
    dealt into pieces by that hash, or one of whole rows, and numbered piece by
    piece, after the rows of the pieces before, so a large group never meets
    in one task.
    """
    pieces = max(1, df.count() // PIECE)
    keys = [group, "_rank", "_piece"]
    dealt = df.withColumn("_rank", F.col(rank) if rank else F.lit(0)).withColumn("_piece", F.pmod(F.col(together) if together else F.xxhash64(*df.columns), F.lit(pieces)))
    sizes = dealt.groupBy(*keys).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_rank", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*[together] * bool(together), *df.columns))
    placed = dealt.withColumn("_inside", inside).join(sizes, keys)
    return placed.withColumn(name, F.col("_before") + F.col("_inside") - 1).select(*df.columns, name)
