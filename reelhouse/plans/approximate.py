"""Approximate dashboard figures: sketches that merge map-side, so neither
a hot movie nor a busy year concentrates rows in one task.  A sketch of few
users is a short list and only grows with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import epoch_year
from reelhouse.operators.windows import top_k

# Distinct-count sketches have 2 ** SKETCH_BITS cells: a standard error of 0.8%.
SKETCH_BITS = 14
# Quantile sketch accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct(column: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_users_per_year(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimated distinct raters, taggers and active users per year."""
    r = ratings.select("user_id", epoch_year("rating_time").alias("year"), F.lit(True).alias("rated"))
    t = tags.select("user_id", epoch_year("tag_time").alias("year"), F.lit(False).alias("rated"))
    events = r.unionByName(t).where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
    return events.groupBy("year").agg(
        _distinct(F.when(F.col("rated"), F.col("user_id"))).alias("raters_est"),
        _distinct(F.when(~F.col("rated"), F.col("user_id"))).alias("taggers_est"),
        _distinct("user_id").alias("users_est"),
    )


def approx_movie_raters(ratings: DataFrame) -> DataFrame:
    """Exact rating rows and estimated distinct raters per movie."""
    keyed = ratings.where(F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
    return keyed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        _distinct("user_id").alias("raters_est"),
    )


def approx_movie_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact rating rows and sketched median and 90th percentile per movie;
    each estimate is one of the movie's rating values."""
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings_cnt"), q.alias("_q")).select(
        "movie_id", "ratings_cnt", F.col("_q")[0].alias("median_est"), F.col("_q")[1].alias("p90_est")
    )


def approx_top_tags(tags: DataFrame, k: int = 100) -> DataFrame:
    """The k most used tags with their use counts.

    Counting is a map-side-combined aggregate, so exact counts cost about
    as much as a sketch here and are within any error bound; the top k is a
    distributed take-ordered (ties by tag).
    """
    counted = tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("uses_est"))
    return top_k(counted, [F.col("uses_est").desc(), F.col("tag").asc()], k)
