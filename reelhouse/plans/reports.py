"""The six dashboard reports, projected from the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import MISSING, year_digits, year_label
from reelhouse.operators.aggregates import value_histogram
from reelhouse.operators.joins import attach
from reelhouse.operators.windows import top_k
from reelhouse.plans.profiles import movie_totals

TOP_MOVIES = 10
TOP_USERS = 100

REPORTS = (
    "report_year_ratings",
    "report_genre_counts",
    "report_top_movies",
    "report_year_users",
    "report_year_user_status",
    "report_top_users",
)


def report_year_ratings(year_info: DataFrame) -> DataFrame:
    """Annual and cumulative rating volume and mean, year as 'YYYY-01-01'."""
    return year_info.select(
        year_label("year").alias("year"),
        "annual_avg_ratings",
        "cumsum_avg_ratings",
        "annual_ratings_cnt",
        "cumsum_ratings_cnt",
        "annual_tags_cnt",
        "cumsum_tags_cnt",
    )


def report_genre_counts(genre_info: DataFrame) -> DataFrame:
    """Movies, mean rating, ratings and tags per genre (totals overlap)."""
    return genre_info.select("genre", "genre_movies_cnt", "genre_avg_ratings", "genre_ratings_cnt", "genre_tags_cnt")


def _most_rated(movies: DataFrame, k: int) -> DataFrame:
    """The k rows with most ratings; ties by id, NULL first."""
    return top_k(movies, [F.col("movie_ratings_cnt").desc(), F.col("movie_id").asc_nulls_first()], k)


def most_rated_movies(movie_years: DataFrame, ratings: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """The k most rated movies with mean, count and histogram; histograms are
    built for these movies only, so the broadcast side has k rows at most."""
    totals = movie_totals(movie_years).select("movie_id", "movie_avg_ratings", "movie_ratings_cnt")
    top = _most_rated(totals, k)
    theirs = ratings.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi")
    dist = value_histogram(theirs, "movie_id", "rating", "movie_ratings_dist")
    return attach(top, dist, "movie_id", {"movie_ratings_dist": MISSING})


def report_top_movies(movie_info: DataFrame, dimension: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """The k most rated movies (by count; ties by id, NULL first), then their
    titles and genres.  The limit runs before the join, as a distributed
    take-ordered; several link rows repeat a movie."""
    top = _most_rated(movie_info.select("movie_id", "movie_avg_ratings", "movie_ratings_cnt", "movie_ratings_dist"), k)
    names = dimension.select("movie_id", "title", "genres")
    return top.join(names, "movie_id", "left").select(
        "movie_id", "title", "genres", "movie_avg_ratings", "movie_ratings_cnt", "movie_ratings_dist"
    )


def report_year_users(year_info: DataFrame) -> DataFrame:
    """Active, rating and tagging users per year, year as 'YYYY-01-01'."""
    return year_info.select(
        year_label("year").alias("year"), "annual_users_cnt", "annual_rating_users_cnt", "annual_tag_users_cnt"
    )


def report_year_user_status(year_info: DataFrame) -> DataFrame:
    """First-time and last-seen users per year, year as four digits."""
    return year_info.select(year_digits("year").alias("year"), "first_use_users_cnt", "recent_use_users_cnt")


def report_top_users(user_info: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The k users with the most ratings (ties by id, NULL first)."""
    top = top_k(user_info, [F.col("user_ratings_cnt_all").desc(), F.col("user_id").asc_nulls_first()], k)
    return top.select(
        "user_id",
        "user_avg_ratings",
        F.col("user_max_rating_time").alias("user_last_rating_time"),
        "user_ratings_cnt_all",
        "user_ratings_cnt_last1year",
        "user_ratings_cnt_last3year",
        F.col("user_max_tag_time").alias("user_last_tag_time"),
        "user_tags_cnt_all",
        "user_tags_cnt_last1year",
        "user_tags_cnt_last3year",
    )
