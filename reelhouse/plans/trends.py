"""Further views for the dashboard: genre rating histograms, user tagging
profiles, year-over-year movie trends and catalog coverage per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.rounding import hundredths, r2_mean_of_units, rating_units
from reelhouse.functions.times import epoch_year
from reelhouse.operators.aggregates import value_histogram
from reelhouse.operators.windows import top_k_per_group
from reelhouse.plans.dimensions import movie_distinct_genres


def genre_rating_dist(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre item of the catalog, the ratings of its movies (each rating
    once per distinct genre of its movie) and their 'value(count)' histogram
    in ascending value order.

    Ratings are counted per (movie, value) before the genre join, so the
    join sees one row per distinct movie rating value.
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paired = per_movie.join(movie_distinct_genres(movies), "movie_id", "inner")
    per_genre = paired.groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    counts = per_genre.groupBy("genre").agg(F.sum("n").alias("ratings_cnt"))
    dist = value_histogram(per_genre, "genre", "rating", "genre_ratings_dist", weight="n")
    return counts.join(dist, "genre").select("genre", "ratings_cnt", "genre_ratings_dist")


def user_tag_profile(tags: DataFrame) -> DataFrame:
    """Per tagging user: tag rows, distinct tag texts (exact), distinct tagged
    movies and first and last tag time."""
    return (
        tags.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("tags_cnt"),
            F.count_distinct("tag").alias("distinct_tags"),
            F.count_distinct("movie_id").alias("tagged_movies"),
            F.min("tag_time").alias("first_tag_time"),
            F.max("tag_time").alias("last_tag_time"),
        )
    )


def movie_year_trend(movie_years: DataFrame) -> DataFrame:
    """Per movie and rated year: ratings and two-decimal mean, with the
    movie's previous rated year and the change since then (NULL for the
    first rated year).  The window holds one movie's years."""
    rated = movie_years.where(
        F.col("year").isNotNull() & F.col("movie_id").isNotNull() & (F.col("ratings_cnt") > 0)
    ).select("movie_id", "year", "ratings_cnt", "avg_ratings")
    w = Window.partitionBy("movie_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_cnt = F.lag("ratings_cnt").over(w)
    prev_h = F.lag(hundredths("avg_ratings")).over(w)
    return rated.select(
        "movie_id",
        "year",
        "ratings_cnt",
        "avg_ratings",
        prev_year.alias("prev_year"),
        (F.col("ratings_cnt") - prev_cnt).alias("ratings_change"),
        ((hundredths("avg_ratings") - prev_h) / 100.0).alias("avg_change"),
    )


def catalog_genre_counts(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per genre item of the whole catalog: movies listing it, how many of
    them have any rating or tag, and how many are idle."""
    active = (
        ratings.select("movie_id").union(tags.select("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
        .withColumn("active", F.lit(1))
    )
    listed = movie_distinct_genres(movies).join(active, "movie_id", "left")
    return listed.groupBy("genre").agg(
        F.count(F.lit(1)).alias("catalog_movies"),
        F.count("active").alias("active_movies"),
        F.count_if(F.col("active").isNull()).alias("idle_movies"),
    )


def user_genre_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the most rated genre in the first and in the latest year in
    which the user rated a catalog movie with genres (ties by genre text).

    Ratings count once per distinct genre of their movie; only (user, year,
    genre) counts are windowed, at most one row per genre and year.
    """
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select(
        "user_id", "movie_id", epoch_year("rating_time").alias("year")
    ).where(F.col("year").isNotNull())
    counts = (
        rated.join(movie_distinct_genres(movies), "movie_id", "inner")
        .groupBy("user_id", "year", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = Window.partitionBy("user_id")
    spans = counts.select(
        "*", F.min("year").over(per_user).alias("_first"), F.max("year").over(per_user).alias("_last")
    )

    def top_of(which: str, prefix: str) -> DataFrame:
        rows = spans.where(F.col("year") == F.col(which))
        top = top_k_per_group(rows, ["user_id"], [F.col("n").desc(), F.col("genre").asc()], 1)
        return top.select(
            "user_id",
            F.col("year").alias(f"{prefix}_year"),
            F.col("genre").alias(f"{prefix}_genre"),
            F.col("n").alias(f"{prefix}_genre_ratings"),
        )

    return top_of("_first", "first").join(top_of("_last", "last"), "user_id")


def tag_year_activity(tags: DataFrame) -> DataFrame:
    """Per year of tag time: tag rows, distinct tag texts, tags used for the
    first time that year (exact text) and distinct tagging users."""
    dated = tags.select("user_id", "tag", epoch_year("tag_time").alias("year")).where(F.col("year").isNotNull())
    per_year = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("tags_cnt"),
        F.count_distinct("tag").alias("distinct_tags"),
        F.count_distinct("user_id").alias("tagging_users"),
    )
    firsts = (
        dated.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.min("year").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("new_tags"))
    )
    return per_year.join(firsts, "year", "left").select(
        "year", "tags_cnt", "distinct_tags", F.coalesce("new_tags", F.lit(0).cast("long")).alias("new_tags"), "tagging_users"
    )


SESSION_GAP_SECONDS = 3600


def user_rating_sessions(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Rating sessions: runs of a user's ratings less than ``gap_seconds`` apart.

    Ratings are first collapsed into (user, minute) buckets with their first
    and last time; as long as the gap is at least a minute, no session can
    break inside a bucket, so sessions over buckets equal sessions over
    rows.  The per-user window then sees the user's active minutes, not the
    user's rows, which keeps a very heavy user from filling one task.
    """
    if gap_seconds < 60:
        raise ValueError("the session gap must be at least one minute")
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("rating_time").isNotNull())
    buckets = rated.groupBy("user_id", F.floor(F.col("rating_time") / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("rating_time").alias("t0"), F.max("rating_time").alias("t1")
    )
    by_time = Window.partitionBy("user_id").orderBy("t0")
    starts = (F.lag("t1").over(by_time).isNull()) | (F.col("t0") - F.lag("t1").over(by_time) >= gap_seconds)
    numbered = buckets.withColumn("_start", starts.cast("int")).withColumn(
        "session", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("t0").alias("session_start"), F.max("t1").alias("session_end"), F.sum("n").alias("ratings_cnt")
    )
    return sessions.select(
        "user_id",
        F.col("session").cast("long").alias("session"),
        "session_start",
        "session_end",
        (F.col("session_end") - F.col("session_start")).alias("duration_sec"),
        "ratings_cnt",
    )


def movie_rerating_changes(ratings: DataFrame) -> DataFrame:
    """Per movie, the users who rated it at two or more distinct times and
    how their rating moved from the first to the latest one.

    The first and latest rating of a (user, movie) pair are the minimum and
    maximum of (rating_time, loaded_at, rating), plain aggregates that
    combine map-side.  avg_change is the exact two-decimal mean of
    latest minus first over the re-rated pairs.
    """
    rated = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull() & F.col("rating_time").isNotNull()
    )
    event = F.struct("rating_time", "loaded_at", "rating")
    pairs = rated.groupBy("movie_id", "user_id").agg(
        F.count_distinct("rating_time").alias("times"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
    )
    rerated = pairs.where(F.col("times") >= 2).select(
        "movie_id",
        (rating_units("last.rating") - rating_units("first.rating")).alias("delta"),
    )
    return rerated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rerated_users"),
        F.count_if(F.col("delta") != 0).alias("changed_users"),
        r2_mean_of_units(F.sum("delta"), F.count(F.lit(1))).alias("avg_change"),
    )


def user_rating_drift(user_years: DataFrame) -> DataFrame:
    """Per user and year with ratings: the stored two-decimal yearly mean and
    its change from the user's previous year with ratings (NULL for the
    first).  The window holds one user's active years."""
    rated = user_years.where(
        F.col("user_id").isNotNull() & F.col("year").isNotNull() & (F.col("ratings_cnt") > 0)
    ).select("user_id", "year", "ratings_cnt", "avg_ratings")
    w = Window.partitionBy("user_id").orderBy("year")
    return rated.select(
        "user_id",
        "year",
        "ratings_cnt",
        "avg_ratings",
        F.lag("year").over(w).alias("prev_year"),
        ((hundredths("avg_ratings") - F.lag(hundredths("avg_ratings")).over(w)) / 100.0).alias("avg_change"),
    )
