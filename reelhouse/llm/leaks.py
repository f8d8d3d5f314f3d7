"""Benchmark items that appear in documents, also with some words changed.

A random walk maps edit distance to Hamming distance: at each step the current
word is noted, and its hash says whether the walk moves on.  Two texts that
differ in a few words soon walk in step again.  Walks start at every window of
about an item's length, in items and documents.  A few notes of a walk are a key,
and there are as many keys as the wanted recall takes.  Where a document and an
item share one, they are compared by exact edit distance, in words.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import KeyFilter, maybe_in, mixed, table, word_hashes, word_runs
from reelhouse.session import stored

#: Notes that make a key, and keys taken from each walk.
NOTED, SAMPLES = 4, 3
#: Items of fewer words are looked for as they are.
SHORT = 10
#: Words of a window at most; a longer item has many windows, and some hold no more than twice their share of changes.
LONGEST = 56
#: Windows walked at once.
BLOCK = 1 << 15
#: Stands between texts; no word has this hash.
_NO_WORD = np.uint64(0)


def window_size(length: int) -> int:
    """Words in the windows of an item: the largest of 8, 11, 15, 21, 29, 40 and 56 within four fifths of it."""
    size = 8
    while size < LONGEST and size * 1.4 <= 0.8 * length:
        size = int(size * 1.4)
    return size


def walks_needed(tolerance: float, recall: float) -> int:
    """Walks from each window, so that a leak at full tolerance is missed with a chance of 1 - recall at most.

    A note is of an unchanged word with a chance of 1 - tolerance.  Half of the
    walks are taken to be in step, which is less than what simulations show.
    """
    shared = (1 - tolerance) ** NOTED / 2
    return math.ceil(math.log(1 - recall) / math.log(1 - shared) / SAMPLES)


@functools.cache
def walk_plan(size: int, walks: int) -> list[tuple[np.uint64, np.ndarray, list[list[int]]]]:
    """For each walk of ``size`` steps a factor for words, factors for notes, and the steps noted in each sample."""
    draw = np.random.default_rng(size)
    odd = lambda n: draw.integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)
    return [(odd(1)[0], odd(NOTED), [sorted(draw.choice(size, NOTED, replace=False).tolist()) for _ in range(SAMPLES)]) for _ in range(walks)]


def walk_keys(words: np.ndarray, start: np.ndarray, size: int, walks: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, key) of all samples of the walks from each start, without those that note a word twice."""
    for factor, factors, samples in walk_plan(size, walks):
        turned = words * factor
        for first in range(0, len(start), BLOCK):
            begin = at = start[first:first + BLOCK]
            keys, noted, good = [np.uint64(size)] * SAMPLES, [-1] * SAMPLES, [True] * SAMPLES
            for step in range(max(map(max, samples)) + 1):
                word = turned[at]
                for i, steps in enumerate(samples):
                    if step in steps:
                        keys[i] = keys[i] + word * factors[steps.index(step)]
                        good[i], noted[i] = good[i] & (at != noted[i]), at
                # Seven of eight words move the walk on.
                at = at + (word >> np.uint64(61 - 3 * (step % 15)) & np.uint64(7) != 0)
            for key, ok in zip(keys, good):
                yield begin[ok], mixed(key[ok]).view(np.int64)


def edits_inside(item: np.ndarray, words: np.ndarray) -> int:
    """Least edit distance between an item and any stretch of the words."""
    place = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        changed = row + 1
        np.minimum(changed[1:], row[:-1] + (words != word), out=changed[1:])
        row = np.minimum.accumulate(changed - place) + place
    return int(row.min())


def find_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.2, recall: float = 0.99, least: int = 1) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, edits.

    An item is found if some stretch of the document turns into it by changing
    at most ``tolerance`` of its words; case A-Z does not count.  Exact copies
    are always found, others with a chance of ``recall`` or more.  Items of fewer
    than ten words must appear unchanged, and those of fewer than ``least`` are
    ignored.  Rows without id or text have no leaks; of repeated ids all texts
    are searched.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null")
    walks = walks_needed(tolerance, recall)

    def changes(length: int) -> int:
        return int(tolerance * length) if length >= SHORT else 0

    def item_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = word_hashes(text)
                length = len(words)
                if max(least, 1) <= length < SHORT:
                    yield pd.DataFrame({"item_id": item, "offset": 0, "size": length, "walked": False, "changes": 0, "key": word_runs(words, length).view(np.int64)})
                elif length >= max(least, SHORT):
                    size = window_size(length)
                    for start, key in walk_keys(words, np.arange(length - size + 1), size, walks):
                        yield pd.DataFrame({"item_id": item, "offset": start, "size": size, "walked": True, "changes": changes(min(length, 2 * size)), "key": key})

    def item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"word": word_hashes(text).view(np.int64)})

    index = stored(items.mapInPandas(item_keys, "item_id long, offset int, size int, walked boolean, changes int, key long").distinct(), "items")
    # At most 7 sizes of windows and 9 of short items.
    sizes = index.groupBy("size", "walked").agg(F.max("changes")).collect()
    passing, in_items = KeyFilter(index.select("key")).test(docs.sparkSession), KeyFilter(items.mapInPandas(item_words, "word long")).test(docs.sparkSession)

    def text_keys(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        strange = np.cumsum(np.append(0, ~in_items(words.view(np.int64)) | (words == _NO_WORD)))
        for size, walked, most in sizes:
            # Each change brings at most one word that no item has, so windows with more of them hold no leak.
            start = np.flatnonzero(strange[size:] - strange[:-size] <= most)
            if walked:
                yield from walk_keys(words, start, size, walks)
            else:
                yield start, word_runs(words, size).view(np.int64)[start]

    def doc_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"]
            for some in np.array_split(np.arange(len(ids)), -(-len(ids) // 100)):
                words = [np.append(word_hashes(texts.iloc[i]), _NO_WORD) for i in some]
                begins = np.cumsum([0, *map(len, words)])
                found = [(start[hit], key[hit]) for start, key in text_keys(np.concatenate(words)) for hit in [passing(key)]]
                start, key = (np.concatenate([part[i] for part in found] or [begins[:0]]) for i in (0, 1))
                doc = np.searchsorted(begins, start, "right") - 1
                yield pd.DataFrame({"doc_id": ids[some][doc], "start": start - begins[doc], "key": key})

    hits = docs.mapInPandas(doc_keys, "doc_id long, start int, key long")
    # Pieces that put the item at about the same place are one candidate.
    place = F.floor((F.col("start") - F.col("offset")) / 8)
    found = stored(hits.join(index, "key").select("doc_id", "item_id", place.alias("place")).distinct(), "candidates")

    texts = maybe_in(docs, found, "doc_id")
    suspects = found.join(items.withColumnRenamed("text", "item"), "item_id").groupBy("doc_id", "item_id", "item").agg(F.collect_set("place").alias("places"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, words = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.text is not last:
                    last, words = row.text, word_hashes(row.text)
                item = word_hashes(row.item)
                allowed = changes(len(item))
                spans = ((8 * p - allowed, 8 * (p + 1) + len(item) + allowed) for p in row.places)
                edits = min(edits_inside(item, words[max(0, a):max(0, b)]) for a, b in spans)
                if edits <= allowed:
                    rows.append((row.doc_id, row.item_id, edits))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

    # A sort-merge join parts the two Python steps, so that a task needs one Python worker only.
    checked = texts.join(suspects.hint("merge"), "doc_id").mapInPandas(verify, "doc_id long, item_id long, edits int")
    return checked.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document, with up to a fifth of their words changed."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
