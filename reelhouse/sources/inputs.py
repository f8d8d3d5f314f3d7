"""The four delivered inputs: two event feeds and two catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUTS = ("ratings", "tags", "movies", "links")

# Column types of each input as delivered in columnar form.
INPUT_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rating_time bigint, loaded_at timestamp",
    "tags": "user_id bigint, movie_id bigint, tag string, tag_time bigint, loaded_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "links": "movie_id bigint, imdb_id string, tmdb_id string",
}


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from a folder holding ``<name>.parquet``."""
    if name not in INPUTS:
        raise ValueError(f"unknown input {name!r}; expected one of {INPUTS}")
    return spark.read.parquet(input_path(folder, name))


def read_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four inputs, lazily; only the columns a plan uses are scanned."""
    return {name: read_input(spark, folder, name) for name in INPUTS}
