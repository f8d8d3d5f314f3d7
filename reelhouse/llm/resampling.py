"""Documents drawn so that their words resemble those of a target collection.

Every run of words falls into one of a fixed number of buckets by its checksum.
A bucket's gain is how much more common it is in the target than in all
documents; a document's weight is the mean gain of its features.  A random part
from a seeded hash turns the order of the scores into a draw without
replacement, in which weightier documents come first more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.checksums import crc32_of_spans
from reelhouse.llm.common import table
from reelhouse.operators.numbering import ranked
from reelhouse.session import stored

#: Bytes that belong to words once A-Z are lower case: digits, letters and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def feature_buckets(text: str | None, runs: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``runs`` words joined by one space."""
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    letters = _WORD[data]
    # Only the first of several separators stays, as a space.
    data = data[letters | np.concatenate(([False], letters[:-1]))] if len(data) else data
    letters = _WORD[data]
    data[~letters] = ord(" ")
    starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1]))) if len(data) else np.zeros(0, np.int64)
    ends = np.append(starts[1:] - 1, len(data) - (not letters[-1])) if len(starts) else starts
    found = [crc32_of_spans(data, starts[:len(starts) - n], ends[n:] - starts[:len(starts) - n]) for n in range(min(runs, len(starts)))]
    return len(starts), np.concatenate(found) % np.uint32(buckets) if found else np.zeros(0, np.uint32)


def bucket_counts(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, runs, buckets)[1], minlength=buckets)
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})

    counts = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():
        total[row["bucket"]] = row["n"]
    return total


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, runs: int = 1, buckets: int = 10_000, seed: int = 2024,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row for each document: ``document`` (its ``keep`` columns, all by default), n_features, weight, score, rank.

    ``percent`` of the documents with ``least`` words or more are drawn and
    numbered from 1 by score, ties by doc_id; ``rank`` is null for all others.
    Null texts have no words and a weight of 0, a null doc_id is drawn like an
    empty one, and repeated rows are documents of their own.  An empty target
    favours nothing but rare features.
    """
    all_counts, target_counts = bucket_counts(docs, runs, buckets), bucket_counts(target, runs, buckets)
    odds = (target_counts + 1.0) * (all_counts.sum() + buckets) / ((all_counts + 1.0) * (target_counts.sum() + buckets))
    gains = np.floor(1000 * np.log(odds)).astype(np.int64)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = feature_buckets(text, runs, buckets)
            rows.append((words, len(found), int(gains[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    luck = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = docs.select(F.struct(*(keep or docs.columns)).alias("document"), F.col("doc_id").alias("_id"), luck.alias("_luck"), weigh("text").alias("_found"))
    scored = stored(weighed.select(
        "document", "_id", "_found.n_features", "_found.weight", (F.col("_found.weight") + F.col("_luck")).alias("score"), (F.col("_found.n_words") >= least).alias("_long")
    ), "scored")
    drawn = scored.where("_long").count() * percent // 100
    placed = ranked(scored, [F.desc("_long"), F.desc("score"), F.col("_id").asc_nulls_last()], "rank")
    return placed.select("document", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn towards the words of the benchmark."""
    drawn = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")
