"""Near-identical embedding vectors, found by Euclidean p-stable hashing.

Vectors are scaled to length one, so that a cosine is a distance.  Each table
projects them on a few random directions and cuts every projection into steps
of equal width; vectors that fall into the same steps share a bucket.  Within
buckets all cosines are computed exactly, in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import mixed, table
from reelhouse.llm.near_duplicates import spanning_links
from reelhouse.operators.components import components
from reelhouse.session import stored

#: Width of a step, for vectors of length one.
WIDTH = 2.0
#: Largest share of linked pairs that no table may bring together.
MISSED = 1e-4
#: Unrelated vectors that may share a bucket on average.
STRANGERS = 256
#: Most vectors in one side of a comparison.
BLOCK = 1024


def same_step(distance: float) -> float:
    """Chance that two points at this distance fall into the same step of a random projection."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """(tables, directions in a table) for so many vectors.

    More vectors need finer buckets, and finer buckets more tables to find
    the same share of the pairs.
    """
    stranger, near = same_step(math.sqrt(2)), same_step(math.sqrt(2 - 2 * cosine))
    directions = max(4, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(stranger)))
    return math.ceil(math.log(MISSED) / math.log1p(-near**directions)), directions


def unit_vector(values: np.ndarray | None) -> np.ndarray | None:
    """The vector at length one; None if it is null, zero or not finite throughout."""
    if values is None or not len(values):
        return None
    vector = np.asarray(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / np.sqrt(vector @ vector)


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    Vectors are linked if their cosine is at least ``cosine``; ``n_links``
    counts the other vectors linked directly, copies included, and
    ``component_id`` is the smallest vec_id reachable over links.  Vectors
    that are null, empty or zero or hold null or non-finite components are
    linked with nothing, nor are vectors of different lengths.  ``kept`` marks
    the vector that bears the component's id, and any without an id.
    """
    vectors = vectors.select("vec_id", "embedding")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [unit_vector(v) for v in batch["embedding"]]
            names = [None if u is None else hashlib.blake2b((np.asarray(v, np.float64) + 0.0).tobytes(), digest_size=16).digest() for u, v in zip(units, batch["embedding"])]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "digest": names, "embedding": [None if u is None else u.tobytes() for u in units]})

    units = vectors.mapInPandas(digests, "vec_id long, digest binary, embedding binary")
    named = stored(units.select("vec_id", "digest"), "vectors")
    classes = stored(named.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "classes")
    distinct = stored(units.join(classes, ["vec_id", "digest"]).dropDuplicates(["digest"]), "units")

    tables, directions = table_sizes(classes.count(), cosine)
    counts, links = _compare(distinct, tables, directions, cosine)
    near = counts.groupBy("digest").agg(F.sum("links").alias("links"))
    grouped = classes.join(near, "digest", "left").join(components(links).withColumnRenamed("node", "digest"), "digest", "left")
    grouped = stored(grouped.withColumn("root", F.coalesce("root", "digest")), "linked")
    ids = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    per_class = stored(grouped.join(ids, "root").select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "components")
    component = F.coalesce("component_id", "vec_id")
    return named.join(per_class, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )


def _compare(distinct: DataFrame, tables: int, directions: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    """(digest, links) counts, to be summed, and links (a, b) that join up all linked vectors."""

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            keys = []
            for data in batch["embedding"]:
                vector = np.frombuffer(data)
                if len(vector) not in planes:
                    draw = np.random.default_rng(len(vector))
                    planes[len(vector)] = draw.normal(size=(tables * directions, len(vector))), draw.uniform(0, WIDTH, tables * directions)
                plane, shift = planes[len(vector)]
                steps = np.floor((plane @ vector + shift) / WIDTH).astype(np.int64).view(np.uint64).reshape(tables, directions)
                odd = mixed(np.arange(1, directions + 1, dtype=np.uint64)) | np.uint64(1)
                keys.append(mixed((mixed(steps) * odd).sum(axis=1, dtype=np.uint64) + np.arange(tables, dtype=np.uint64) + np.uint64(len(vector) << 32)).view(np.int64))
            yield pd.DataFrame({"digest": batch["digest"], "keys": keys})

    keyed = stored(distinct.select("digest", "embedding").mapInPandas(buckets, "digest binary, keys array<long>"), "keys")
    members = keyed.select("digest", F.posexplode("keys").alias("at", "bucket"))
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("digest"), "parts"))
    # Every two parts of a bucket meet in one block, and each part meets itself.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = members.select("digest", "at", "bucket", "part", other.alias("other"))
    pair = F.least("part", "other"), F.greatest("part", "other")
    blocks = stored(blocks.select("digest", "at", F.xxhash64("bucket", *pair).alias("block"), (F.col("part") > F.col("other")).alias("right"), (F.col("part") == F.col("other")).alias("alone")), "blocks")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block", sort=False):
            units = np.stack([np.frombuffer(v) for v in block["embedding"]])
            keys, copies, names = np.stack(block["keys"].to_numpy()), block["copies"].to_numpy(), block["digest"].to_numpy()
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            found += [(names[a], names[b], None) for a, b in spanning_links(near)]
            if not block["alone"].iloc[0]:
                side = block["right"].to_numpy()
                near &= side[:, None] != side
            a, b = np.nonzero(near)
            # A pair that shares several buckets counts in the first table only.
            for at in range(0, len(a), 1 << 16):
                x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
                first = (keys[x] == keys[y]).argmax(axis=1) == block["at"].iloc[0]
                links = np.bincount(x[first], copies[y[first]], len(names)).astype(np.int64)
                found += [(names[i], None, links[i]) for i in np.flatnonzero(links)]
        return pd.DataFrame(found, columns=["a", "b", "links"]).astype({"links": "Int64"})

    bins = max(1, blocks.count() // 2000)
    rows = blocks.join(distinct.select("digest", "copies", "embedding"), "digest").join(keyed, "digest")
    found = rows.groupBy(F.pmod("block", F.lit(bins))).applyInPandas(compare, "a binary, b binary, links long")
    found = stored(found, "links")
    return found.where("b is null").select(F.col("a").alias("digest"), "links"), found.where("b is not null").select("a", "b")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links among all rows of the embeddings table at cosine 0.95, whatever their labels."""
    return near_vectors(table(spark, folder, "embeddings"))
