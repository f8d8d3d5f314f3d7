"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Alternates two joins until nothing changes: first the larger neighbours
    of each node, then its smaller ones, are linked to the smallest node of
    the neighbourhood.  Each turn about halves the distances, so a few turns
    do.  Links of a node to itself and repeated links are harmless; a node
    that is linked with itself only is left out.
    """
    pairs, before = _tidy(links.toDF("high", "low")), None
    while True:
        pairs = stored(pairs, "links")
        now = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == before:
            break
        before = now
        around = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = around.where("other > node").join(least, "node").select("other", "least")
        up = _tidy(up.toDF("high", "low"))
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").select("low", "least").union(least)
        pairs = _tidy(down.toDF("high", "low"))
    roots = pairs.select("low").distinct()
    return pairs.union(roots.select("low", "low")).toDF("node", "root")


def _tidy(pairs: DataFrame) -> DataFrame:
    """Each link once, the larger node first."""
    ordered = pairs.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    return ordered.where("high <> low").distinct()
