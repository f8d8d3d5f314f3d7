"""Continuous ingestion of delivered event files into the typed fact tables.

Deliveries land as Parquet files in a landing folder.  A Structured
Streaming query picks up new files in arrival order and appends them to the
fact table through the file sink, whose commit log makes every micro-batch
land exactly once; the checkpoint records which files were read.  A run
stopped at any point resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import use_utc
from reelhouse.sources.inputs import INPUT_SCHEMAS

# Files taken per micro-batch, so a backlog is worked off in bounded batches.
FILES_PER_BATCH = 1000

FACT_COLUMNS = {
    "ratings": ("user_id", "movie_id", "rating", "rating_time", "loaded_at"),
    "tags": ("user_id", "movie_id", "tag", "tag_time", "loaded_at"),
}


def delivery_stream(
    spark: SparkSession, landing: str, feed: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The landing folder of a feed as a stream of delivered rows."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_deliveries(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    feed: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Append every landed, not yet ingested file to the fact table, then stop.

    Uses the available-now trigger, so a scheduler can run it after each
    delivery; a continuous deployment uses a processing-time trigger instead.
    """
    use_utc(spark)
    rows = delivery_stream(spark, landing, feed, files_per_batch).select(*FACT_COLUMNS[feed])
    query = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact table as committed by the stream (its commit log is honoured)."""
    return spark.read.parquet(table)
