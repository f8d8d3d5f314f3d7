"""All-time profiles per user, movie, genre and year, rolled up from the
year summaries.

Means are recombined from the stored two-decimal yearly means, weighted by
their counts, and rounded again (two-stage rounding), all in integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.rounding import hundredths, r2_mean_of_hundredths, r2_ratio, r2_weighted_mean
from reelhouse.functions.times import MISSING, epoch_text
from reelhouse.operators.aggregates import conditional_sum, first_last_counts, sum_or_zero
from reelhouse.operators.joins import attach, bridge_join
from reelhouse.operators.windows import running_totals


def user_profile(user_years: DataFrame) -> DataFrame:
    """Per user (NULL user one group): active years, weighted mean, counts over
    all and the latest 1 and 3 active years, and first and last times."""
    latest1 = F.col("last_i_year") == 1
    latest3 = F.col("last_i_year") <= 3
    return user_years.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_years_n"),
        r2_weighted_mean("avg_ratings", "ratings_cnt").alias("user_avg_ratings"),
        sum_or_zero("ratings_cnt").alias("user_ratings_cnt_all"),
        conditional_sum(latest1, "ratings_cnt").alias("user_ratings_cnt_last1year"),
        conditional_sum(latest3, "ratings_cnt").alias("user_ratings_cnt_last3year"),
        epoch_text(F.min("min_rating_time")).alias("user_min_rating_time"),
        epoch_text(F.max("max_rating_time")).alias("user_max_rating_time"),
        sum_or_zero("tags_cnt").alias("user_tags_cnt_all"),
        conditional_sum(latest1, "tags_cnt").alias("user_tags_cnt_last1year"),
        conditional_sum(latest3, "tags_cnt").alias("user_tags_cnt_last3year"),
        epoch_text(F.min("min_tag_time")).alias("user_min_tag_time"),
        epoch_text(F.max("max_tag_time")).alias("user_max_tag_time"),
    )


def movie_totals(movie_years: DataFrame) -> DataFrame:
    """Per active movie (NULL movie one group): weighted mean (0 if unrated),
    counts and first and last times, as numbers."""
    return movie_years.groupBy("movie_id").agg(
        F.coalesce(r2_weighted_mean("avg_ratings", "ratings_cnt"), F.lit(0.0)).alias("movie_avg_ratings"),
        sum_or_zero("ratings_cnt").alias("movie_ratings_cnt"),
        F.min("min_rating_time").alias("_min_r"),
        F.max("max_rating_time").alias("_max_r"),
        sum_or_zero("tags_cnt").alias("movie_tags_cnt"),
        F.min("min_tag_time").alias("_min_t"),
        F.max("max_tag_time").alias("_max_t"),
    )


def movie_profile(movie_years: DataFrame, rating_dist: DataFrame, tag_dist: DataFrame) -> DataFrame:
    """``movie_totals`` with both distribution texts; what is missing shows as '-'."""
    joined = attach(attach(movie_totals(movie_years), rating_dist, "movie_id"), tag_dist, "movie_id")
    return joined.select(
        "movie_id",
        "movie_avg_ratings",
        "movie_ratings_cnt",
        F.coalesce("movie_ratings_dist", F.lit(MISSING)).alias("movie_ratings_dist"),
        epoch_text("_min_r").alias("movie_min_rating_time"),
        epoch_text("_max_r").alias("movie_max_rating_time"),
        "movie_tags_cnt",
        F.coalesce("movie_tags_dist", F.lit(MISSING)).alias("movie_tags_dist"),
        epoch_text("_min_t").alias("movie_min_tag_time"),
        epoch_text("_max_t").alias("movie_max_tag_time"),
    )


def _genre_rollup(movie_years: DataFrame, bridge: DataFrame, by: list[str]) -> DataFrame:
    """Movie-year rows paired with every bridge row of their movie (genre NULL
    without a pair), aggregated per (by, movie) first and then per ``by``.

    The two levels replace a distinct count: the first level also absorbs a
    hot movie, so the genre level only sees one row per movie.
    """
    paired = bridge_join(movie_years, bridge, "movie_id")
    per_movie = paired.groupBy(*by, "movie_id").agg(
        F.sum("ratings_cnt").alias("r"),
        F.sum(hundredths("avg_ratings") * F.col("ratings_cnt")).alias("h"),
        F.sum("tags_cnt").alias("t"),
        F.min("min_rating_time").alias("min_r"),
        F.max("max_rating_time").alias("max_r"),
        F.min("min_tag_time").alias("min_t"),
        F.max("max_tag_time").alias("max_t"),
    )
    return per_movie.groupBy(*by).agg(
        F.count("movie_id").alias("movies_cnt"),
        r2_mean_of_hundredths(F.sum("h"), F.sum("r")).alias("avg_ratings"),
        F.sum("r").alias("ratings_cnt"),
        F.sum("t").alias("tags_cnt"),
        F.min("min_r").alias("min_r"),
        F.max("max_r").alias("max_r"),
        F.min("min_t").alias("min_t"),
        F.max("max_t").alias("max_t"),
    )


def genre_profile(movie_years: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per genre of active movies (NULL genre one group): distinct movies,
    weighted mean, rating and tag counts, first and last times.  A movie
    counts fully towards each of its genres."""
    g = _genre_rollup(movie_years, bridge, ["genre"])
    return g.select(
        "genre",
        F.col("movies_cnt").alias("genre_movies_cnt"),
        F.col("avg_ratings").alias("genre_avg_ratings"),
        F.col("ratings_cnt").alias("genre_ratings_cnt"),
        epoch_text("min_r").alias("genre_min_rating_time"),
        epoch_text("max_r").alias("genre_max_rating_time"),
        F.col("tags_cnt").alias("genre_tags_cnt"),
        epoch_text("min_t").alias("genre_min_tag_time"),
        epoch_text("max_t").alias("genre_max_tag_time"),
    )


def genre_year_activity(movie_years: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per genre and year: active movies, ratings, two-stage mean and tags."""
    g = _genre_rollup(movie_years, bridge, ["genre", "year"])
    return g.select("genre", "year", "movies_cnt", "ratings_cnt", "avg_ratings", "tags_cnt")


YEAR_PROFILE_COLUMNS = (
    "year", "annual_rating_movies_cnt", "annual_ratings_cnt", "cumsum_ratings_cnt",
    "annual_avg_ratings", "cumsum_avg_ratings", "annual_tag_movies_cnt", "annual_tags_cnt",
    "cumsum_tags_cnt", "annual_users_cnt", "annual_rating_users_cnt",
    "annual_rating_users_percent", "annual_tag_users_cnt", "annual_tag_users_percent",
    "first_use_users_cnt", "recent_use_users_cnt",
)


def year_profile(movie_years: DataFrame, user_years: DataFrame) -> DataFrame:
    """Per distinct movie-summary year (NULL one row): movie-side annual and
    cumulative counts and means, user-side counts and shares, and the users
    first and last seen that year.

    Everything is aggregated to years before the one unpartitioned window,
    which therefore holds one row per year.
    """
    m = movie_years.groupBy("year").agg(
        F.count_if(F.col("ratings_cnt") > 0).alias("annual_rating_movies_cnt"),
        F.sum("ratings_cnt").alias("annual_ratings_cnt"),
        F.sum(hundredths("avg_ratings") * F.col("ratings_cnt")).alias("_h"),
        F.count_if(F.col("tags_cnt") > 0).alias("annual_tag_movies_cnt"),
        F.sum("tags_cnt").alias("annual_tags_cnt"),
    )
    m = running_totals(
        m,
        [F.col("year").asc_nulls_first()],
        {"cumsum_ratings_cnt": "annual_ratings_cnt", "_cum_h": "_h", "cumsum_tags_cnt": "annual_tags_cnt"},
    )
    u = user_years.groupBy("year").agg(
        F.count(F.lit(1)).alias("annual_users_cnt"),
        F.count_if(F.col("ratings_cnt") > 0).alias("annual_rating_users_cnt"),
        F.count_if(F.col("tags_cnt") > 0).alias("annual_tag_users_cnt"),
    )
    firsts, lasts = first_last_counts(user_years, "user_id", "year", "first_use_users_cnt", "recent_use_users_cnt")
    joined = attach(attach(attach(m, u, "year"), firsts, "year"), lasts, "year")
    return joined.select(
        "year",
        "annual_rating_movies_cnt",
        "annual_ratings_cnt",
        "cumsum_ratings_cnt",
        r2_mean_of_hundredths(F.col("_h"), F.col("annual_ratings_cnt")).alias("annual_avg_ratings"),
        r2_mean_of_hundredths(F.col("_cum_h"), F.col("cumsum_ratings_cnt")).alias("cumsum_avg_ratings"),
        "annual_tag_movies_cnt",
        "annual_tags_cnt",
        "cumsum_tags_cnt",
        "annual_users_cnt",
        "annual_rating_users_cnt",
        r2_ratio(F.col("annual_rating_users_cnt"), F.col("annual_users_cnt")).alias("annual_rating_users_percent"),
        "annual_tag_users_cnt",
        r2_ratio(F.col("annual_tag_users_cnt"), F.col("annual_users_cnt")).alias("annual_tag_users_percent"),
        F.coalesce("first_use_users_cnt", F.lit(0).cast("long")).alias("first_use_users_cnt"),
        F.coalesce("recent_use_users_cnt", F.lit(0).cast("long")).alias("recent_use_users_cnt"),
    )
