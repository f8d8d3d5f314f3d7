"""Pairs of rows that share a group, without a task that holds a large group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that one task pairs with as many others.
BLOCK = 512


def larger_within(rows: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """(group, low, others): for the members of each group, arrays of the larger members of that group.

    Together the arrays hold every two different members of a group once, and
    take a fraction of the space of pairs.  ``rows`` hold each member of a
    group once.  Large groups are dealt into blocks by a hash, and each array
    comes from one block.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"), F.count("*").alias("_size")).where("_size > 1").drop("_size")
    dealt = rows.select(*group, member).join(sizes, list(group))
    blocks = dealt.groupBy(*group, F.pmod(F.xxhash64(member), "_blocks").alias("_block")).agg(F.collect_list(member).alias("_members"))
    each = dealt.select(*group, F.col(member).alias("low"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    others = F.filter("_members", lambda other: other > F.col("low"))
    return each.join(blocks, [*group, "_block"]).select(*group, "low", others.alias("others")).where(F.size("others") > 0)
