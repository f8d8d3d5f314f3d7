"""Continuously maintained rating aggregates.

A streaming aggregation keeps per-key running counts and exact sums in the
state store of its checkpoint, so state survives restarts.  No watermark is
set: a late row updates the year (or movie) it belongs to whenever it
arrives.  After each micro-batch the updated keys are published to a
keyed change log (``reelhouse.sources.changelog``): a folder per batch id,
replaced if the batch is replayed, so nothing is published twice.  The
current table is, per key, the row of the latest batch that touched it;
``compact`` snapshots it so reads skip the older batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.rounding import UNITS, rating_units, r2_mean_of_units
from reelhouse.functions.times import epoch_year
from reelhouse.session import use_utc
from reelhouse.sources import changelog
from reelhouse.streaming.ingest import FILES_PER_BATCH, delivery_stream


def year_rating_state(rows: DataFrame) -> DataFrame:
    """Per rating year: rows, non-NULL ratings and their exact sum in rating units."""
    return rows.groupBy(epoch_year("rating_time").alias("year")).agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        F.count(rating_units("rating")).alias("rated_cnt"),
        F.sum(rating_units("rating")).alias("ratings_units"),
    )


def movie_rating_state(rows: DataFrame) -> DataFrame:
    """Per movie: rows, non-NULL ratings, exact sum and latest rating time."""
    return rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        F.count(rating_units("rating")).alias("rated_cnt"),
        F.sum(rating_units("rating")).alias("ratings_units"),
        F.max("rating_time").alias("last_rating_time"),
    )


def _publisher(out: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.publish(batch, out, batch_id)

    return publish


def run_aggregate_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    state: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Fold every new delivery into the aggregate state and publish the
    updated keys, then stop (available-now trigger)."""
    use_utc(spark)
    query = (
        state(delivery_stream(spark, landing, "ratings", files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Per key, the values published by the latest batch that updated it."""
    return changelog.current(spark, out, [key])


def compact(spark: SparkSession, out: str, key: str) -> int | None:
    """Snapshot the published rows so later reads skip the older batches."""
    return changelog.compact(spark, out, [key])


def year_ratings_view(spark: SparkSession, out: str) -> DataFrame:
    """Current annual rating counts, exact sum and R2 mean."""
    cur = current_rows(spark, out, "year")
    return cur.select(
        "year",
        "ratings_cnt",
        "rated_cnt",
        (F.col("ratings_units") / UNITS).cast("double").alias("ratings_sum"),
        r2_mean_of_units(F.col("ratings_units"), F.col("rated_cnt")).alias("avg_rating"),
    )


def movie_ratings_view(spark: SparkSession, out: str) -> DataFrame:
    """Current per-movie counts, unrounded mean and latest rating time."""
    cur = current_rows(spark, out, "movie_id")
    mean = F.when(F.col("rated_cnt") > 0, (F.col("ratings_units") / UNITS).cast("double") / F.col("rated_cnt"))
    return cur.select("movie_id", "ratings_cnt", "rated_cnt", mean.alias("mean_rating"), "last_rating_time")
