"""For each member of many groups, those others that share most groups with it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one block of members, the fewest blocks of large tables, and counts that a task holds at once.
ROWS, BLOCKS, CELLS = 4_000_000, 8, 1 << 21


def closest(rows: DataFrame, group: str, member: str, least: int, k: int) -> DataFrame:
    """(member, other, common) with at least ``least`` common groups, among them each member's ``k`` closest others.

    ``rows`` is a stored table that holds each member of a group once.  Closest
    is the largest cosine of two members' sets of groups, then the smallest
    other.  Members are dealt into blocks, and one task counts what the members
    of one block share with those of another.  So pairs are never written, only
    the ``k`` best of each member in each block.
    """
    size = rows.count()
    blocks = max(1, -(-size // ROWS), min(BLOCKS, size // 10_000))
    lists = rows.groupBy(group, F.pmod(F.xxhash64(member), F.lit(blocks)).cast("int").alias("_block")).agg(F.collect_list(F.col(member).cast("long")).alias("members"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = lists.select(F.col("_block").alias("_one"), every.alias("_two"), F.lit(True).alias("mine"), F.col(group).alias("group"), "members")
    theirs = lists.select(every.alias("_one"), F.col("_block").alias("_two"), F.lit(False).alias("mine"), F.col(group).alias("group"), "members")

    def search(table: pa.Table) -> pa.Table:
        side = table["mine"].combine_chunks()
        return _closest(_flat(table.filter(side)), _flat(table.filter(pc.invert(side))), least, k)

    return mine.union(theirs).groupBy("_one", "_two").applyInArrow(search, "member long, other long, common long").toDF(member, "other", "common")


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups in ascending order, how many members each has, and all their members."""
    table = table.select(["group", "members"]).sort_by("group").combine_chunks()
    lists = pa.concat_arrays(table["members"].chunks) if table.num_rows else pa.array([], pa.list_(pa.int64()))
    return table["group"].to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False)


def _closest(mine: tuple[np.ndarray, ...], theirs: tuple[np.ndarray, ...], least: int, k: int) -> pa.Table:
    """The ``k`` closest of the second members for each of the first."""
    groups, lengths, members = theirs
    others, column = np.unique(members, return_inverse=True)
    sizes, starts, width = np.bincount(column, minlength=len(others)), np.cumsum(lengths) - lengths, len(others)
    found = [np.zeros((3, 0), np.int64)]
    if width and len(mine[0]):
        at = np.minimum(np.searchsorted(groups, mine[0]), len(groups) - 1)
        at = np.repeat(np.where(groups[at] == mine[0], at, -1), mine[1])
        own, row = np.unique(mine[2], return_inverse=True)
        order = np.argsort(row, kind="stable")
        order = order[at[order] >= 0]
        row, at = row[order], at[order]
        ends = np.concatenate(([0], np.cumsum(lengths[at])))
        high = max(1, CELLS // width)
        for low in range(0, len(own), high):
            first, last = np.searchsorted(row, (low, low + high))
            counts = np.zeros(min(high, len(own) - low) * width, np.int64)
            while first < last:
                end = min(last, max(first + 1, np.searchsorted(ends, ends[first] + CELLS, "right") - 1))
                times = lengths[at[first:end]]
                place = np.repeat(starts[at[first:end]] - ends[first:end] + ends[first], times) + np.arange(ends[end] - ends[first])
                counts += np.bincount(column[place] + np.repeat((row[first:end] - low) * width, times), minlength=len(counts))
                first = end
            found.append(_best(counts, own[low:low + high], others, sizes, least, k))
    return pa.table(dict(zip(("member", "other", "common"), np.concatenate(found, axis=1))))


def _best(counts: np.ndarray, own: np.ndarray, others: np.ndarray, sizes: np.ndarray, least: int, k: int) -> np.ndarray:
    """(member, other, common) of the best ``k`` in each row of ``counts``."""
    hits = np.flatnonzero(counts >= least)
    row, column = np.divmod(hits, len(others))
    different = own[row] != others[column]
    row, column, common = row[different], column[different], counts[hits[different]]
    # For one member the order is that of common * common / size; only what may be among the best is compared exactly.
    score, keep = common * common / sizes[column], np.ones(len(row), bool)
    bounds = np.searchsorted(row, np.arange(len(own) + 1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start > k:
            keep[start:end] = score[start:end] >= np.partition(score[start:end], -k)[-k] * (1 - 1e-12)
    row, column, common = row[keep], column[keep], common[keep]
    whole, rest = np.divmod(common * common, sizes[column])
    order = np.lexsort((column, -rest / sizes[column], -whole, row))
    row, column, common = row[order], column[order], common[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return np.stack([own[row[top]], others[column[top]], common[top]])
