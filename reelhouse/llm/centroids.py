"""Clusters of integer vectors around centroids, with exact arithmetic.

Components are whole numbers from a small range, so the squared differences
between the values that occur and the centroids fit in small tables, one for
each dimension.  The distances of many vectors are then gathered from these
tables and added up, without a multiplication per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.session import stored

#: Vectors whose distances are looked up at once.
BLOCK = 4096
#: Whole components up to this size have squared distances within 64 bits.
LARGEST = 1 << 27


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each point's nearest centroid, the smaller number if several are."""
    distances = np.zeros((len(points), len(centroids)), np.int64)
    for values, places in zip(points.T, centroids.T):
        occurring, codes = np.unique(values, return_inverse=True)
        squares = (occurring[:, None].astype(np.int64) - places) ** 2
        distances += squares.take(codes, axis=0)
    number = distances.argmin(axis=1)
    return number, distances[np.arange(len(points)), number]


def blocks(batch: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of a batch in blocks of bounded size, with their place in the batch."""
    for at in range(0, len(batch), BLOCK):
        here = slice(at, at + BLOCK)
        yield here, np.stack(batch["vector"].iloc[here].to_numpy())


def whole_vectors(vectors: DataFrame, dimensions: int, steps: int) -> DataFrame:
    """(vec_id, vector) with each component x as floor(steps * x), of vectors that are whole and finite."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * steps) < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", scaled.cast("array<int>").alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, steps: int = 256, seed: int = 2) -> DataFrame:
    """One row for each usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors (vec_id, embedding) of another length than ``dimensions`` are left
    out, as are those with a null or non-finite component or one of 2**27
    steps and more.  The first centroids are vectors drawn by a hash of
    ``seed`` and vec_id; if there are fewer vectors than ``clusters``, each is
    one.  Every round moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays.  Repeated rows count as often as they
    occur, and other columns are ignored.  ``distance`` is squared; inertia is
    its sum.
    """
    points = stored(whole_vectors(vectors, dimensions, steps), "points")
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for here, block in blocks(batch):
                number, distance = nearest(block, centroids)
                yield pd.DataFrame({"vec_id": batch["vec_id"].iloc[here], "cluster": number, "distance": distance})

    assigned = stored(points.mapInPandas(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, n, sum(inertia.values()), names[c]) for c, n in inertia.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the points nearest to it; tasks send one sum per cluster and dimension."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            for _, block in blocks(batch):
                number, _ = nearest(block, centroids)
                order = np.argsort(number, kind="stable")
                found, starts = np.unique(number[order], return_index=True)
                sums[found, :-1] += np.add.reduceat(block[order].astype(np.int64), starts, axis=0)
                sums[found, -1] += np.diff(np.append(starts, len(block)))
        cluster, place = np.nonzero(sums)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    totals = points.mapInPandas(add_up, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    sums = np.zeros((clusters, dimensions + 1), np.int64)
    for row in totals.collect():
        sums[row["cluster"], row["place"]] = row["total"]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table in 40 clusters, after five rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"))
