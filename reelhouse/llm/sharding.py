"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start in shards by a hash of their id,
then move, turn by turn, to the shard where most documents linked to them are,
as far as that shard has room.  A last step evens the counts out exactly,
moving documents without links first, then whole groups, the smallest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.llm.numbering import PIECE, numbered
from reelhouse.session import stored

#: Share by which a shard may exceed its size between turns, most turns, and parts of a group that no shard can hold.
SLACK, TURNS, SLICES = 0.05, 10, 1024


def balanced_shards(docs: DataFrame, links: list[str], shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 within each shard.

    Documents with equal, non-null values in all ``links`` columns are linked.
    Shard sizes differ by one row at most, so a group larger than a shard is
    spread over several.  Columns of ``docs`` named like the two are replaced,
    and repeated rows are documents of their own.
    """
    docs = docs.drop(*{"shard", "slot"} - set(links))
    alone = F.when(F.greatest(*[F.col(c).isNull() for c in links], F.lit(False)), F.xxhash64(*docs.columns))
    state = docs.withColumn("_group", F.xxhash64(*links, alone)).withColumn("_shard", F.pmod(F.xxhash64(*docs.columns), F.lit(shards)).cast("int"))
    state = stored(state, "shards")
    rows = state.count()
    state = stored(_gathered(state, rows / shards), "shards")
    even = stored(_even_out(state, rows, shards).drop("_group").withColumnRenamed("_shard", "shard"), "shards")
    return numbered(even, "shard", "slot")


def _gathered(state: DataFrame, fair: float) -> DataFrame:
    """``state`` after all turns, with most groups in one shard.

    The turns only handle how many documents of each torn group are in each
    shard.  The documents follow at the end, in one step.
    """
    columns = state.columns
    # Groups beyond a shard's size, fewer than there are shards, move in slices.
    large = [row["_group"] for row in state.groupBy("_group").count().where(F.col("count") > fair).select("_group").collect()]
    part = F.when(F.col("_group").isin(large), F.pmod(F.xxhash64(*columns), F.lit(SLICES))).otherwise(0).cast("int")
    state = state.withColumn("_slice", part)
    sizes = {row["_shard"]: row["count"] for row in state.groupBy("_shard").count().collect()}
    cells = state.groupBy("_group", "_slice", F.col("_shard").alias("_start")).agg(F.count("*").alias("_n")).withColumn("_shard", F.col("_start"))
    group = Window.partitionBy("_group")
    torn = F.min("_shard").over(group) < F.max("_shard").over(group)
    cells = stored(cells.withColumn("_torn", torn).where("_torn").drop("_torn"), "cells")
    for turn in range(TURNS):
        cells, moved = _turn(cells, sizes, fair, turn)
        if not moved:
            break
    moves = cells.where("_shard <> _start").select("_group", "_slice", F.col("_start").alias("_shard"), F.col("_shard").alias("_goal"))
    placed = state.join(moves, ["_group", "_slice", "_shard"], "left")
    return placed.withColumn("_shard", F.coalesce("_goal", "_shard")).select(*columns)


def _turn(cells: DataFrame, sizes: dict[int, int], fair: float, turn: int) -> tuple[DataFrame, int]:
    """One move of cells to the shard where most of their group is, and how many documents moved; updates ``sizes``."""
    # Groups avoid shards that are full, and meet in another one if all of theirs are; equal choices are spread by a hash.
    free = [s for s, n in sizes.items() if n <= fair]
    open_to = ~F.col("_shard").isin([s for s, n in sizes.items() if n > fair * (1 + SLACK)])
    other = F.array(*map(F.lit, free))[F.pmod(F.xxhash64("_group", F.lit(turn)), F.lit(max(1, len(free)))).cast("int")] if free else F.lit(None)
    group = Window.partitionBy("_group")
    best = F.max_by("_shard", F.struct(open_to, "_held", F.xxhash64("_group", "_shard"))).over(group)
    wishes = cells.withColumn("_held", F.sum("_n").over(Window.partitionBy("_group", "_shard")))
    wishes = wishes.withColumn("_all", F.sum("_n").over(group)).withColumn("_goal", F.coalesce(F.when(~F.bool_or(open_to).over(group), other), best))
    # Groups that have met stay where they are.
    wishes = wishes.withColumn("_goal", F.when(F.col("_held") < F.col("_all"), F.col("_goal")).otherwise(F.col("_shard")))
    wishes = stored(wishes.drop("_held"), "wishes")
    flows = _flows(wishes)
    enter, leave = {}, {}
    for start, goal, n in flows:
        enter[goal] = enter.get(goal, 0) + n
        leave[start] = leave.get(start, 0) + n
    room = {s: max(0.0, fair * (1 + SLACK) - sizes.get(s, 0) + leave.get(s, 0)) for s in enter}
    if not any(room.values()):
        return cells, 0
    share = F.create_map(*[F.lit(float(x)) if i % 2 else F.lit(x) for s in enter for i, x in enumerate((s, room[s] / enter[s]))])[F.col("_goal")]
    # Whole groups are let in by one draw, a new one each turn; a group beyond a shard's size fills it slice by slice.
    draw = F.pmod(F.xxhash64(F.lit(turn), F.col("_group"), F.when(F.col("_all") > fair, F.xxhash64("_slice", "_start"))), F.lit(1_000_000)) / 1_000_000
    goes = F.coalesce((F.col("_goal") != F.col("_shard")) & (draw < share), F.lit(False))
    moved = _flows(wishes.where(goes))
    for start, goal, n in moved:
        sizes[start] -= n
        sizes[goal] = sizes.get(goal, 0) + n
    return wishes.withColumn("_shard", F.when(goes, F.col("_goal")).otherwise(F.col("_shard"))).select(*cells.columns), sum(n for *_, n in moved)


def _flows(wishes: DataFrame) -> list[tuple[int, int, int]]:
    """(shard, goal, documents) for what wants to move."""
    return [tuple(row) for row in wishes.where("_shard <> _goal").groupBy("_shard", "_goal").agg(F.sum("_n")).collect()]


def _even_out(state: DataFrame, rows: int, shards: int) -> DataFrame:
    """Moves the rows above each shard's exact size to the shards below theirs.

    Groups leave whole, but for the last one of a shard and the last one that fits into another.
    """
    columns = state.columns
    groups = state.groupBy("_group").agg(F.count("*").alias("_n"))
    large = F.when(F.col("_n") > PIECE, F.xxhash64(*columns))
    ordered = state.join(groups, "_group").select(*columns, F.ceil(F.log2("_n")).cast("int").alias("_class"), F.coalesce(large, "_group").alias("_together"))
    placed = stored(numbered(stored(ordered, "shards"), "_shard", "_place", "_class", "_together"), "shards")
    sizes = {row["_shard"]: row["count"] for row in placed.groupBy("_shard").count().collect()}
    fair = {s: rows // shards + (s < rows % shards) for s in range(shards)}
    start, over, gaps = 0, [], []
    for s in range(shards):
        if (more := sizes.get(s, 0) - fair[s]) > 0:
            over.append((s, more, start))
            start += more
    if not over:
        return state
    start = 0
    for s in range(shards):
        if (less := fair[s] - sizes.get(s, 0)) > 0:
            start += less
            gaps.append((s, start))
    leaves, number = F.lit(False), F.lit(None).cast("long")
    for s, more, at in over:
        here = (F.col("_shard") == s) & (F.col("_place") < more)
        leaves, number = leaves | here, F.when(here, F.col("_place") + at).otherwise(number)
    goal = F.lit(None).cast("int")
    for s, end in reversed(gaps):
        goal = F.when(number < end, s).otherwise(goal)
    return placed.withColumn("_shard", F.when(leaves, goal).otherwise(F.col("_shard"))).select(*columns)


def text_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of a text together."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = balanced_shards(docs, ["size", "text_crc32", "text_hash"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
