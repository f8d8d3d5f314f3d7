"""Audiences of genres as small sketches that answer for any span of years.

A sketch tells how many users it has seen, and two of them can be joined.  So
one sketch for each genre and year, stored once, is enough to estimate how many
users any genres share over any years, without reading the ratings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import epoch_year
from reelhouse.plans.dimensions import movie_distinct_genres
from reelhouse.sources.warehouse import Warehouse

#: The base-2 logarithm of a sketch's cells: an error of 0.2 % on average, in at most 256 kB.
PRECISION = 18


def store_genre_audiences(warehouse: Warehouse, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep (genre, year, users), one sketch for each genre and year of rating, as a standing table."""
    rated = ratings.where("user_id is not null").select("user_id", "movie_id", epoch_year("rating_time").alias("year"))
    users = rated.join(movie_distinct_genres(movies), "movie_id").groupBy("genre", "year").agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))
    draft = warehouse.standing()
    notes = {"genre": "Genre of the rated movies", "year": "Year of the ratings", "users": "Sketch of the users who rated"}
    stored = draft.replace("dws", "genre_audiences", users, "Who rated movies of each genre in each year, as sketches", notes)
    warehouse.keep(draft)
    return stored


def genre_audience_overlap(audiences: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """For every two genres, estimates of both audiences and of the users in both, over the given years."""
    genres = audiences.where(F.col("year").between(from_year, to_year)).groupBy("genre").agg(F.hll_union_agg("users").alias("users"))
    a, b = genres.toDF("genre_a", "a"), genres.toDF("genre_b", "b")
    # There is one row for each genre, of which the catalog has a few dozen.
    pairs = a.join(b, F.col("genre_a") < F.col("genre_b"))
    size = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    shared = size("a") + size("b") - size(F.hll_union("a", "b"))
    return pairs.select(
        "genre_a", "genre_b", size("a").alias("audience_a_est"), size("b").alias("audience_b_est"), F.greatest(shared, F.lit(0.0)).alias("shared_est")
    )
