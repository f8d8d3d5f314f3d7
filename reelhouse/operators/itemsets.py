"""Sets of items that many baskets have, with the items that often go with each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most tasks that share the search, words of 64 baskets that one step compares, and rows of one batch of results.
TASKS, WORDS, ROWS = 512, 1 << 18, 50_000


def companions(baskets: DataFrame, size: int, least: float) -> DataFrame:
    """(given, other, both, alone) for every set of items and other item that at least ``least`` baskets have together.

    ``baskets`` hold arrays ``items`` of different numbers below ``size``, the
    most frequent item being 0.  ``both`` counts the baskets with the set and
    the other item, ``alone`` those with the set.  A set is looked for where
    the baskets with its rarest item meet.  They hold all that is counted for
    it, so sets are never joined, and what is shuffled depends on the baskets
    and not on how many sets they have in common.
    """

    @F.pandas_udf("binary")
    def packed(items: pd.Series) -> pd.Series:
        has = np.zeros((len(items), size), bool)
        has[np.repeat(np.arange(len(items)), items.str.len()), np.concatenate(items.to_list())] = True
        return pd.Series([row.tobytes() for row in np.packbits(has, axis=1)])

    def search(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, alone = [], 0
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["basket"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            parts.append(np.packbits(np.unpackbits(rows, axis=1, count=size).T, axis=1))
            alone += batch.num_rows
        return _batches(_companions(key[0].as_py(), _words(np.concatenate(parts, axis=1)), alone, least))

    each = baskets.select("items", packed("items").alias("basket")).select(F.explode("items").alias("rarest"), "basket")
    dealt = each.repartition(max(1, min(size, TASKS)), "rarest")
    return dealt.groupBy("rarest").applyInArrow(search, "given array<int>, other int, both long, alone long")


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of packed bits as rows of 64-bit words."""
    return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view(np.uint64)


def _companions(rarest: int, having: np.ndarray, alone: int, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Results for the sets with one rarest item; ``having`` tells for each item which of that item's baskets have it."""
    counts = np.bitwise_count(having).sum(axis=1, dtype=np.int64)
    items = np.flatnonzero((counts >= least) & (np.arange(len(counts)) != rarest))
    counts, given = counts[items], np.array([rarest])
    yield np.tile(given, (len(items), 1)), items, counts, np.full(len(items), alone)
    # Each entry is a set, the items that go with it, their baskets and how many, and the next item to add to the set.
    todo = [(given, items, having[items], counts, 0)]
    while todo:
        given, items, having, counts, start = todo.pop()
        end = min(np.searchsorted(items, given[-1]), start + max(1, WORDS // max(1, having.size)))
        if start >= end:
            continue
        todo.append((given, items, having, counts, end))
        common = having[start:end, None] & having
        both = np.bitwise_count(common).sum(axis=2, dtype=np.int64)
        both[np.arange(end - start), np.arange(start, end)] = -1
        enough = both >= least
        added, other = np.nonzero(enough)
        sets = np.column_stack([np.tile(given, (len(added), 1)), items[start + added]])
        yield sets, items[other], both[added, other], counts[start + added]
        for child, enough_with in enumerate(enough, start):
            kept = np.flatnonzero(enough_with)
            if len(kept) and kept[0] < child:
                rest = common[child - start, kept]
                if 64 * rest.shape[1] > 2 * counts[child] + 64:
                    rest = _only(rest, having[child])
                todo.append((np.append(given, items[child]), items[kept], rest, both[child - start, kept], 0))


def _only(having: np.ndarray, baskets: np.ndarray) -> np.ndarray:
    """The bits of some baskets, moved together."""
    chosen = np.unpackbits(baskets.view(np.uint8)).astype(bool)
    return _words(np.packbits(np.unpackbits(having.view(np.uint8), axis=1)[:, chosen], axis=1))


def _batches(results: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """The results in batches, so that a task never holds all of them."""
    found, rows = [], 0
    for result in results:
        found.append(result)
        rows += len(result[1])
        if rows >= ROWS:
            yield _batch(found)
            found, rows = [], 0
    if rows:
        yield _batch(found)


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    sets, other, both, alone = zip(*found)
    ends = np.cumsum(np.concatenate([[0], *(np.full(len(given), given.shape[1]) for given in sets)]))
    given = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([given.ravel() for given in sets]), pa.int32()))
    columns = [given, pa.array(np.concatenate(other), pa.int32()), pa.array(np.concatenate(both), pa.int64()), pa.array(np.concatenate(alone), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["given", "other", "both", "alone"])
