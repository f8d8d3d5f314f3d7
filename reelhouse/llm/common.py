"""Shared pieces of the corpus operators: tables, word hashes, id filters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 1 << 20
_SEED = np.random.default_rng(20240229)
_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES[_SPACE] = 0
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
_ODD = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit hashes spread evenly, so that any of them can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order, A-Z taken as a-z.

    Words are what stands between space, tab, line and page breaks.  Long
    texts are hashed in pieces cut at such breaks.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        piece = data[at:end]
        letters = ~_SPACE[piece]
        starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
        if len(starts):
            lengths = np.diff(np.append(starts, len(piece)))
            place = np.arange(starts[0], len(piece)) - np.repeat(starts, lengths)
            values = _CODES[piece[starts[0]:]] * _POWERS[place & 0xFFF]
            found.append(np.add.reduceat(values, starts - starts[0]))
        at = end
    return mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total += words[i:i + n] * _ODD[i]
    return mixed(total)


class KeyFilter:
    """A bitmap of fixed size that passes every listed key and few others.

    It costs the same memory for any number of keys; when it fills up it only
    passes more rows on to the exact join that follows.
    """

    BITS = 1 << 24

    def __init__(self, keys: DataFrame):
        word, bit = F.expr(f"(key & {self.BITS - 1}) >> 6"), F.expr("shiftleft(1L, cast(key & 63 as int))")
        words = keys.toDF("key").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
        self.bits = np.zeros(self.BITS // 64, np.int64)
        self.bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def test(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """A function for tasks that says which 64-bit keys may be listed."""
        shared, last = spark.sparkContext.broadcast(self.bits), self.BITS - 1
        return lambda keys: (shared.value[(keys & last) >> 6] >> (keys & 63)) & 1 == 1


def maybe_in(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in ``wanted``: all that are, and few others."""
    passing = KeyFilter(wanted.select(F.xxhash64(column))).test(df.sparkSession)

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(passing(keys.to_numpy(np.int64)))

    return df.where(listed(F.xxhash64(column)))
