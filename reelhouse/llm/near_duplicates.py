"""Groups of near-identical documents, found by min-max hashing.

Every document is reduced to its set of word shingles.  Under each hash
function both the smallest and the largest value of the set are kept, so one
evaluation gives two unbiased samples of the set's similarity to others.
Runs of these values form band keys; documents that share a key are compared
exactly on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import KeyFilter, mixed, table, word_hashes, word_runs
from reelhouse.operators.components import components
from reelhouse.session import stored

#: Hash functions, and values in a band: 160 values in 32 bands miss a pair
#: of similarity 0.8 with probability 0.000003.
FUNCTIONS, BAND = 80, 5
_FACTORS = np.random.default_rng(7).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)
#: Most documents that are compared with each other in one piece of work, and about the most shingles they may have together.
BLOCK, SHINGLES = 256, 1 << 21


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    return np.unique(word_runs(words, min(size, len(words)))) if len(words) else words


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of minima and each band of maxima."""
    low = np.full(FUNCTIONS, 2**64 - 1, np.uint64)
    high = np.zeros(FUNCTIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = np.multiply.outer(_FACTORS, shingles[at:at + 2048])
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    bands = np.concatenate((low, high)).reshape(-1, BAND)
    return mixed((mixed(bands) * _FACTORS[:BAND]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their shingle sets have ``percent`` of their union
    in common; ``component_id`` is the smallest doc_id reachable over links
    and ``kept`` marks the document that bears it.  Texts without words and
    null texts have no shingles and are linked with nothing.  Rows that share
    a doc_id are judged by their own texts.  A document without doc_id gets
    the component of its copies, if any, and is kept otherwise.
    """
    docs = docs.select("doc_id", "text")

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "digest": [digest(s) if len(s) else None for s in sets],
                "keys": [band_keys(s) if len(s) else None for s in sets],
            })

    signed = stored(docs.mapInPandas(signatures, "doc_id long, n_shingles long, digest binary, keys array<long>"), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    members = stored(classes.select("digest", "doc_id", "n_shingles", F.explode("keys").alias("bucket")), "bands")
    buckets = _distinct_buckets(members)
    members = stored(members.join(buckets, "bucket"), "buckets")

    sets = _shingle_sets(docs, members.select("doc_id", "digest").distinct(), shingle)
    part = F.pmod(F.xxhash64("digest"), "parts")
    links = stored(_links(members.select("digest", "n_shingles", F.xxhash64("bucket", part).alias("block")), sets, percent), "links")
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = links.union(_links(_blocks_of_rest(large, components(links)), sets, percent))

    roots = components(links)
    grouped = classes.join(roots, classes["digest"] == roots["node"], "left").select("digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    names = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(names, "root").select("digest", "component_id"), "components")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; repeated rows stay once."""
    ids = near_duplicates(docs, shingle, percent).groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    ids = stored(ids.where("doc_id is not null and (rows > 1 or not kept)"), "repeated")
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).union(repeated.select(*docs.columns))


def _distinct_buckets(members: DataFrame) -> DataFrame:
    """(bucket, size, parts) of the keys that several sets share; of keys with the same members, one.

    A bucket is compared in so many parts that each is small enough for a task.
    """
    parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.least(F.count("*"), F.ceil(F.sum("n_shingles") / SHINGLES)))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), parts.alias("parts"), F.bit_xor(F.xxhash64("digest")).alias("who"))
    return sizes.where("size > 1").groupBy("size", "parts", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "size", "parts")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(digest, shingles) of the wanted documents, read from their texts once more.

    The ids are tested where the sets are made, so that a task needs one Python worker only.
    """
    passing = KeyFilter(wanted.select(F.xxhash64("doc_id"))).test(docs.sparkSession)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[passing(batch["key"].to_numpy(np.int64))]
            sets = [shingle_set(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": [digest(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    keyed = docs.withColumn("key", F.xxhash64("doc_id"))
    sets = keyed.mapInPandas(full_sets, "doc_id long, digest binary, shingles binary")
    return stored(sets.join(wanted, ["doc_id", "digest"], "left_semi").dropDuplicates(["digest"]).drop("doc_id"), "shingles")


def _blocks_of_rest(large: DataFrame, roots: DataFrame) -> DataFrame:
    """(digest, n_shingles, block) that compare what is not yet linked in buckets of several blocks.

    Nearly all members of a large bucket belong to one component by now.
    Any link that is still missing has an end outside it, so only the members
    outside meet every block of the bucket.
    """
    large = large.join(roots, large["digest"] == roots["node"], "left").withColumn("root", F.coalesce("root", "digest"))
    shares = large.groupBy("bucket", "root").agg(F.count("*").alias("share"))
    main = shares.groupBy("bucket").agg(F.max_by("root", F.struct("share", "root")).alias("main"), F.max("share").alias("most"))
    rows = large.join(main, "bucket").where("size > most")
    blocks, rests = F.col("parts"), F.ceil(F.col("parts") * (F.col("size") - F.col("most")) / F.col("size"))
    place = F.xxhash64("digest", F.lit("rest"))
    all_rows = rows.select("digest", "n_shingles", "bucket", F.pmod(place, blocks).alias("part"), F.explode(F.sequence(F.lit(0), rests - 1)).alias("rest"))
    outside = rows.where("root <> main").select("digest", "n_shingles", "bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("part"), F.pmod(place, rests).alias("rest"))
    return all_rows.union(outside).select("digest", "n_shingles", F.xxhash64("bucket", "part", "rest").alias("block")).distinct()


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join up all similar sets within each block."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block", sort=False):
            names = block["digest"].to_numpy()
            near = similar([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
            found += [(names[a], names[b]) for a, b in spanning_links(near)]
        return pd.DataFrame(found, columns=["a", "b"])

    rows, shingles = blocks.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    bins = max(1, rows // 2000, shingles // SHINGLES)
    return blocks.join(sets, "digest").groupBy(F.pmod("block", F.lit(bins))).applyInPandas(link, "a binary, b binary")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union, as a square table."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), 8192):
        here = (column >= at) & (column < at + 8192)
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[owner[here], column[here] - at] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first member of each connected group to its other members."""
    links, left = [], np.ones(len(near), bool)
    for first in range(len(near)):
        if left[first]:
            left[first] = False
            edge = near[first] & left
            while edge.any():
                left &= ~edge
                links += [(first, other) for other in np.flatnonzero(edge)]
                edge = near[edge].any(axis=0) & left
    return links


def word_triple_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 percent in common."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)
