"""Keyed change logs: upserts without rewriting unchanged rows.

A change log is a folder of batches, ``<out>/batch_id=N``, each holding the
new values of the keys that changed in batch N.  The current table is, per
key, the row of the newest batch that holds it.  Writing a batch again
replaces the same folder, so a repeated batch changes nothing.

``compact`` folds the current rows up to a batch into a snapshot under the
hidden folder ``<out>/_snapshots/upto=N``; readers combine the newest
snapshot with the batches after it, so reads stay bounded as batches pile
up.  Old batch folders are left in place and simply no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import partition_values


def publish(rows: DataFrame, out: str, batch_id: int) -> None:
    """Write the changed rows of one batch (replacing that batch if present)."""
    rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def _snapshots(out: str) -> str:
    return f"{out}/_snapshots"


def _latest_snapshot(spark: SparkSession, out: str, upto: int | None) -> int | None:
    snaps = [n for n in partition_values(spark, _snapshots(out), "upto") if upto is None or n <= upto]
    return snaps[-1] if snaps else None


def _latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _rows_since_snapshot(spark: SparkSession, out: str, upto: int | None) -> DataFrame | None:
    if not partition_values(spark, out, "batch_id"):
        return None
    published = spark.read.parquet(out)
    if upto is not None:
        published = published.where(F.col("batch_id") <= upto)
    snap = _latest_snapshot(spark, out, upto)
    if snap is None:
        return published
    base = (
        spark.read.parquet(_snapshots(out))
        .where(F.col("upto") == snap)
        .drop("upto")
        .withColumn("batch_id", F.lit(snap))
    )
    newer = published.where(F.col("batch_id") > snap)
    return base.unionByName(newer.select(*base.columns))


def current(
    spark: SparkSession,
    out: str,
    keys: Sequence[str],
    upto: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame | None:
    """Current rows (as of batch ``upto``, default the newest); None if empty.

    ``only`` restricts the result to the rows whose key columns present in
    that DataFrame match one of its rows (NULL matching NULL); it may hold
    all key columns or just some, e.g. the entity of a (year, entity) key.
    The restriction comes before the per-key reduction, so only those rows
    are reduced.
    """
    rows = _rows_since_snapshot(spark, out, upto)
    if rows is None:
        return None
    if only is not None:
        match = [k for k in keys if k in only.columns]
        wanted = only.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(match)]).distinct()
        cond = None
        for i, k in enumerate(match):
            c = rows[k].eqNullSafe(wanted[f"_k{i}"])
            cond = c if cond is None else cond & c
        rows = rows.join(wanted, cond, "left_semi")
    return _latest_per_key(rows, keys)


def compact(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None) -> int | None:
    """Snapshot the current rows as of batch ``upto`` (default the newest).

    Returns the batch id of the snapshot, or None when nothing is published.
    """
    batches = [n for n in partition_values(spark, out, "batch_id") if upto is None or n <= upto]
    if not batches:
        return None
    last = batches[-1]
    rows = current(spark, out, keys, upto=last)
    rows.write.mode("overwrite").parquet(f"{_snapshots(out)}/upto={last}")
    return last
