"""Analyses beyond the six reports: cohorts, gaps, yearly rankings, value
distributions, taste profiles, tag vocabularies and exact statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.rounding import r2_mean
from reelhouse.functions.text import normal_tag
from reelhouse.functions.times import epoch_month, epoch_year
from reelhouse.operators.aggregates import frequency_list, value_histogram
from reelhouse.operators.windows import running_totals, top_k_per_group
from reelhouse.plans.dimensions import movie_distinct_genres


def activity_user_years(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (user_id, year) of activity with a flag for having rated.

    Activity is a rating or tag row with a user and a time in range.
    """
    r = ratings.select("user_id", epoch_year("rating_time").alias("year"), F.lit(True).alias("rated"))
    t = tags.select("user_id", epoch_year("tag_time").alias("year"), F.lit(False).alias("rated"))
    events = r.unionByName(t).where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
    return events.groupBy("user_id", "year").agg(F.max("rated").alias("rated"))


def user_cohort_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Users by first-activity year (cohort), counted in each year they are active."""
    uy = activity_user_years(ratings, tags)
    uy = uy.withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
    return uy.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("rated").alias("raters")
    )


def user_active_year_gaps(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Users whose active years have gaps: first, last, active and idle years."""
    per_user = activity_user_years(ratings, tags).groupBy("user_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("active_years")
    )
    gaps = (F.col("last_year") - F.col("first_year") + 1 - F.col("active_years")).cast("long")
    return per_user.withColumn("gap_years", gaps).where(F.col("gap_years") > 0)


def yearly_new_movies(ratings: DataFrame) -> DataFrame:
    """Per year, movies first rated that year and the running total of rated movies."""
    firsts = (
        ratings.where(F.col("movie_id").isNotNull())
        .select("movie_id", epoch_year("rating_time").alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("movie_id")
        .agg(F.min("year").alias("year"))
    )
    per_year = firsts.groupBy("year").agg(F.count(F.lit(1)).alias("new_movies"))
    return running_totals(per_year, [F.col("year")], {"total_movies": "new_movies"})


def yearly_top_movies(movie_years: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k movies with the most ratings (ties by id), with titles."""
    rated = movie_years.where(
        F.col("year").isNotNull() & F.col("movie_id").isNotNull() & (F.col("ratings_cnt") > 0)
    ).select("year", "movie_id", "ratings_cnt", "avg_ratings")
    top = top_k_per_group(rated, ["year"], [F.col("ratings_cnt").desc(), F.col("movie_id").asc()], k)
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "year", "rank", "movie_id", "title", "ratings_cnt", "avg_ratings"
    )


def yearly_rating_values(ratings: DataFrame) -> DataFrame:
    """Rows per (year, rating value) and their share of the year's rows."""
    counted = ratings.groupBy(epoch_year("rating_time").alias("year"), "rating").agg(
        F.count(F.lit(1)).alias("rows")
    )
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("year"))
    return counted.withColumn("share", share.cast("double"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre of the rated movies: ratings, R2 mean and last time."""
    rated = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )
    paired = rated.join(movie_distinct_genres(movies), "movie_id", "inner")
    return paired.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        r2_mean("rating").alias("avg_rating"),
        F.max("rating_time").alias("last_rating_time"),
    )


def genre_top_tags(tags: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the k most used tags (ties by tag) and the movies using them.

    Tags are counted per (movie, tag) before the genre join, so the join
    and the genre aggregate only see one row per distinct movie tag.
    """
    per_movie = (
        tags.where(F.col("tag").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_genre = (
        per_movie.join(movie_distinct_genres(movies), "movie_id", "inner")
        .groupBy("genre", "tag")
        .agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("movies"))
    )
    top = top_k_per_group(per_genre, ["genre"], [F.col("uses").desc(), F.col("tag").asc()], k)
    return top.select("genre", "rank", "tag", "uses", "movies")


def tag_usage(tags: DataFrame) -> DataFrame:
    """Every distinct tag text: uses, tagged movies, tagging users, first and last use."""
    return (
        tags.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count_distinct("movie_id").alias("movies"),
            F.count_distinct("user_id").alias("users"),
            F.min("tag_time").alias("first_time"),
            F.max("tag_time").alias("last_time"),
        )
    )


def movie_tag_dist_normalized(tags: DataFrame) -> DataFrame:
    """Per movie, tag counts after folding case, white space and Unicode form.

    Exact (movie, tag) pairs are counted first; only those distinct pairs go
    through the Python normaliser.
    """
    exact = (
        tags.where(F.col("movie_id").isNotNull() & F.col("tag").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    folded = exact.select("movie_id", normal_tag("tag").alias("norm"), "n").where(F.col("norm").isNotNull())
    counts = folded.groupBy("movie_id").agg(F.sum("n").alias("tags_cnt"))
    dist = frequency_list(folded, "movie_id", "norm", "movie_tags_dist", weight="n")
    return counts.join(dist, "movie_id").select("movie_id", "tags_cnt", "movie_tags_dist")


def monthly_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per calendar month: ratings, tags, distinct active users and R2 mean."""
    r = ratings.select(epoch_month("rating_time").alias("month"), "user_id", "rating", F.lit(1).alias("is_rating"))
    t = tags.select(
        epoch_month("tag_time").alias("month"), "user_id", F.lit(None).cast("double").alias("rating"), F.lit(0).alias("is_rating")
    )
    events = r.unionByName(t).where(F.col("month").isNotNull())
    return events.groupBy("month").agg(
        F.sum("is_rating").cast("long").alias("ratings_cnt"),
        F.sum(1 - F.col("is_rating")).cast("long").alias("tags_cnt"),
        F.count_distinct("user_id").alias("active_users"),
        r2_mean("rating").alias("avg_rating"),
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie, single-stage statistics over raw ratings."""
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_distinct("user_id").alias("raters"),
    )


def movie_rating_median(ratings: DataFrame) -> DataFrame:
    """Per movie, the exact median rating.

    Ratings are first counted per (movie, value); a window over each
    movie's distinct values then locates the middle positions, so no movie's
    rows are ever gathered in one place.
    """
    counted = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_value = Window.partitionBy("movie_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.select(
        "movie_id",
        "rating",
        "n",
        F.sum("n").over(by_value).alias("upto"),
        F.sum("n").over(Window.partitionBy("movie_id")).alias("total"),
    )
    lo = F.call_function("div", F.col("total") - 1, F.lit(2))
    hi = F.call_function("div", F.col("total"), F.lit(2))
    start = F.col("upto") - F.col("n")

    def holds(pos):
        return (start <= pos) & (pos < F.col("upto"))

    return placed.groupBy("movie_id").agg(
        F.max("total").alias("ratings_cnt"),
        ((F.max(F.when(holds(lo), F.col("rating"))) + F.max(F.when(holds(hi), F.col("rating")))) / 2).alias(
            "median_rating"
        ),
    )


def user_rating_dist(ratings: DataFrame) -> DataFrame:
    """Per user, row count and ascending 'value(count)' histogram text."""
    rated = ratings.where(F.col("user_id").isNotNull())
    counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_cnt"))
    dist = value_histogram(rated, "user_id", "rating", "user_ratings_dist")
    return counts.join(dist, "user_id").select("user_id", "ratings_cnt", "user_ratings_dist")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): latest rating_time (NULL earliest), then
    latest load, then higher rating (NULL lowest).

    A max over a struct is an ordinary aggregate with map-side combining,
    so a pair with many copies is reduced before the shuffle.  The result
    does not depend on row order, and applying it again changes nothing.
    """
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    best = keyed.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rating_time", "loaded_at", "rating")).alias("_best")
    )
    return best.select(
        "user_id", "movie_id", F.col("_best.rating").alias("rating"),
        F.col("_best.rating_time").alias("rating_time"), F.col("_best.loaded_at").alias("loaded_at"),
    )


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating of each user for each movie."""
    return latest_rating_per_pair(ratings)


def upsert_latest_ratings(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """The current-ratings table after one delivery: replaying it is a no-op."""
    cols = ["user_id", "movie_id", "rating", "rating_time", "loaded_at"]
    return latest_rating_per_pair(current.select(*cols).unionByName(delivery.select(*cols)))
