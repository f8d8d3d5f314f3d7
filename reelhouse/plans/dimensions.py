"""Movie dimension, movie-to-genre bridge and derived catalog views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_id, split_items

IMDB_PREFIX = "https://www.imdb.com/title/"
TMDB_PREFIX = "https://www.themoviedb.org/movie/"


def movie_dimension(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Every catalog movie with its external ids as bigint.

    A movie with k link rows yields k rows, one without links is kept once
    with NULL ids, and links of movies outside the catalog are dropped.
    """
    typed_links = links.select(
        "movie_id",
        parse_id("imdb_id").alias("imdb_id"),
        parse_id("tmdb_id").alias("tmdb_id"),
    )
    return movies.select("movie_id", "title", "genres").join(typed_links, "movie_id", "left").select(
        "movie_id", "title", "imdb_id", "tmdb_id", "genres"
    )


def movie_genre_bridge(movies: DataFrame) -> DataFrame:
    """One row per movie and item of its '|'-separated genre list.

    Items are kept exactly (no trimming or de-duplication); NULL genres give
    no row.
    """
    return movies.select("movie_id", F.explode(split_items("genres")).alias("genre"))


def movie_distinct_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct genre item (for 'counts once per genre')."""
    return movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(split_items("genres"))).alias("genre")
    )


def movie_genre_lookup(movies: DataFrame, movie_id: int | None = None) -> DataFrame:
    """The bridge rows of one movie; by default the smallest catalog id.

    The default id is found by an aggregate joined back in, so no value
    passes through the driver.
    """
    bridge = movie_genre_bridge(movies)
    if movie_id is not None:
        return bridge.where(F.col("movie_id") == F.lit(movie_id))
    first = movies.agg(F.min("movie_id").alias("_wanted"))
    return bridge.join(F.broadcast(first), bridge["movie_id"] == first["_wanted"], "inner").select(
        "movie_id", "genre"
    )


def _at_least_7_digits(n):
    s = n.cast("string")
    return F.when(F.length(s) >= 7, s).otherwise(F.lpad(s, 7, "0"))


def movie_external_links(
    dimension: DataFrame, imdb_prefix: str = IMDB_PREFIX, tmdb_prefix: str = TMDB_PREFIX
) -> DataFrame:
    """Per movie-dimension row, URLs of its two external pages (NULL without id)."""
    return dimension.select(
        "movie_id",
        "title",
        F.when(F.col("imdb_id").isNotNull(), F.concat(F.lit(imdb_prefix + "tt"), _at_least_7_digits(F.col("imdb_id")))).alias("imdb_url"),
        F.when(F.col("tmdb_id").isNotNull(), F.concat(F.lit(tmdb_prefix), F.col("tmdb_id").cast("string"))).alias("tmdb_url"),
    )
