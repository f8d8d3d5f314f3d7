"""Data quality checks: validation with quarantine, cast failures,
duplicates, orphans, catalog gaps, time-domain checks and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import GENRES, NO_GENRES, id_parses, split_items
from reelhouse.functions.times import epoch_year, load_day, timestamp_seconds_of, timestamp_year
from reelhouse.operators.aggregates import counts_by
from reelhouse.plans.comments import column_comment
from reelhouse.sources.warehouse import Warehouse

# The valid rating values: half stars from 0.5 to 5.0.
RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate holds, else NULL."""
    out = None
    for name, failed in reversed(rules):
        out = F.when(failed, F.lit(name)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out


def _rating_rules() -> list[tuple[str, Column]]:
    r = F.col("rating")
    return [
        ("null_user", F.col("user_id").isNull()),
        ("null_movie", F.col("movie_id").isNull()),
        ("null_rating", r.isNull()),
        ("bad_rating", ~r.isin(*RATING_VALUES)),
        ("null_time", F.col("rating_time").isNull()),
        ("time_after_load", F.col("rating_time") > timestamp_seconds_of("loaded_at")),
    ]


def _tag_rules() -> list[tuple[str, Column]]:
    t = F.col("tag")
    return [
        ("null_user", F.col("user_id").isNull()),
        ("null_movie", F.col("movie_id").isNull()),
        ("null_tag", t.isNull()),
        ("blank_tag", t.rlike(r"(?U)^\s*$")),
        ("null_time", F.col("tag_time").isNull()),
        ("time_after_load", F.col("tag_time") > timestamp_seconds_of("loaded_at")),
    ]


def _split(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    checked = df.withColumn("reason", first_broken_rule(rules))
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull())
    return clean, quarantined


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they are the input."""
    return _split(ratings.select("user_id", "movie_id", "rating", "rating_time", "loaded_at"), _rating_rules())


def split_tags(tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they are the input."""
    return _split(tags.select("user_id", "movie_id", "tag", "tag_time", "loaded_at"), _tag_rules())


def store_split(warehouse: Warehouse, feed: str, clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Replace the standing tables ``clean_<feed>`` and ``quarantined_<feed>`` together; returns the latter, read back."""
    notes, draft = {name: column_comment(name) for name in clean.columns}, warehouse.standing()
    draft.replace("dwd", f"clean_{feed}", clean, f"Usable {feed}, repeats kept", notes)
    stored = draft.replace(
        "dwd", f"quarantined_{feed}", quarantined, f"Unusable {feed}, repeats kept", {**notes, "reason": "First rule that the row breaks"}
    )
    warehouse.keep(draft)
    return stored


def link_cast_failures(links: DataFrame) -> DataFrame:
    """Link rows whose present external ids would be lost by the lenient cast."""
    imdb_ok = F.col("imdb_id").isNull() | id_parses("imdb_id")
    tmdb_ok = F.col("tmdb_id").isNull() | id_parses("tmdb_id")
    return links.select(
        "movie_id", "imdb_id", "tmdb_id", imdb_ok.alias("imdb_ok"), tmdb_ok.alias("tmdb_ok")
    ).where(~F.col("imdb_ok") | ~F.col("tmdb_ok"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Rating events (user, movie, rating, time; NULLs equal) seen in two or
    more rows, with copies, distinct load times and first and last load."""
    return (
        ratings.groupBy("user_id", "movie_id", "rating", "rating_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def orphan_activity_movies(ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Non-NULL movie ids with activity but no catalog row, with their counts."""
    r = counts_by(ratings.where(F.col("movie_id").isNotNull()), ["movie_id"], "ratings_cnt")
    t = counts_by(tags.where(F.col("movie_id").isNotNull()), ["movie_id"], "tags_cnt")
    active = r.join(t, "movie_id", "full").fillna({"ratings_cnt": 0, "tags_cnt": 0})
    orphans = active.join(movies.select("movie_id"), "movie_id", "left_anti")
    linked = links.select("movie_id").distinct().withColumn("in_links", F.lit(True))
    return orphans.join(linked, "movie_id", "left").select(
        "movie_id", "ratings_cnt", "tags_cnt", F.coalesce("in_links", F.lit(False)).alias("in_links")
    )


def idle_catalog_movies(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies that no rating or tag row refers to."""
    referenced = ratings.select("movie_id").union(tags.select("movie_id")).where(F.col("movie_id").isNotNull())
    return movies.select("movie_id", "title", "genres").join(referenced.distinct(), "movie_id", "left_anti")


def duplicate_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Catalog movies without exactly one link row, and linked ids missing
    from the catalog, with link rows and distinct (imdb, tmdb) pairs."""
    pairs = links.groupBy("movie_id", "imdb_id", "tmdb_id").agg(F.count(F.lit(1)).alias("_n"))
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("_n").alias("link_rows"), F.count(F.lit(1)).alias("distinct_links")
    )
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog"))
    both = catalog.join(per_movie, "movie_id", "full").select(
        "movie_id",
        F.coalesce("link_rows", F.lit(0).cast("long")).alias("link_rows"),
        F.coalesce("distinct_links", F.lit(0).cast("long")).alias("distinct_links"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )
    return both.where((F.col("in_catalog") & (F.col("link_rows") != 1)) | ~F.col("in_catalog"))


def genre_list_check(movies: DataFrame) -> DataFrame:
    """Movies whose genre list fails the vocabulary, with the first problem."""
    items = split_items("genres")
    allowed = F.array(*[F.lit(g) for g in (*GENRES, NO_GENRES)])
    rules = [
        ("null_genres", F.col("genres").isNull()),
        ("unknown_genre", F.exists(items, lambda x: ~F.array_contains(allowed, x))),
        ("marker_not_alone", F.array_contains(items, NO_GENRES) & (F.size(items) > 1)),
        ("repeated_genre", F.size(F.array_distinct(items)) < F.size(items)),
    ]
    return (
        movies.select("movie_id", "genres", first_broken_rule(rules).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def rating_time_domain(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows per (source, event year, load year): late and impossible times."""
    r = ratings.select(
        F.lit("rating").alias("source"),
        epoch_year("rating_time").alias("event_year"),
        timestamp_year("loaded_at").alias("load_year"),
    )
    t = tags.select(
        F.lit("tag").alias("source"),
        epoch_year("tag_time").alias("event_year"),
        timestamp_year("loaded_at").alias("load_year"),
    )
    return counts_by(r.unionByName(t), ["source", "event_year", "load_year"], "rows")


def delivery_log(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per UTC load day: rows, unusable rows and repeated events of
    each feed, and the days since the delivery before.

    An event (all columns but the load time; NULLs equal) belongs to the day
    that first brought it; every further row of it is a repeat.
    """
    day = load_day("loaded_at").alias("load_day")

    def per_day(rows: DataFrame, kind: str, rules: list[tuple[str, Column]]) -> DataFrame:
        event = [c for c in rows.columns if c != "loaded_at"]
        totals = rows.groupBy(day).agg(
            F.count(F.lit(1)).alias(f"{kind}_cnt"), F.count_if(first_broken_rule(rules).isNotNull()).alias(f"bad_{kind}")
        )
        first_seen = rows.groupBy(*event).agg(F.min(day).alias("load_day"))
        joined = totals.join(counts_by(first_seen, ["load_day"], "_new"), "load_day", "left")
        repeats = F.col(f"{kind}_cnt") - F.coalesce("_new", F.lit(0))
        return joined.withColumn(f"repeated_{kind}", repeats).drop("_new")

    r = per_day(ratings.select("user_id", "movie_id", "rating", "rating_time", "loaded_at"), "ratings", _rating_rules())
    t = per_day(tags.select("user_id", "movie_id", "tag", "tag_time", "loaded_at"), "tags", _tag_rules())
    counts = ["ratings_cnt", "tags_cnt", "bad_ratings", "bad_tags", "repeated_ratings", "repeated_tags"]
    # The window holds one row per delivery day.
    previous = F.lag("load_day").over(Window.orderBy("load_day"))
    return r.join(t, "load_day", "full").fillna(0, counts).select(
        "load_day", *counts, F.datediff("load_day", previous).alias("days_since_previous")
    )


def activity_reconciliation(
    ratings: DataFrame,
    tags: DataFrame,
    movie_years: DataFrame,
    user_years: DataFrame,
    user_info: DataFrame,
    movie_info: DataFrame,
    year_info: DataFrame,
) -> DataFrame:
    """One row per consistency check between layers: expected (input rows)
    against actual (the layer's total), and whether they agree."""

    def actuals(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        """One row (check, actual) for each of the layer's ``values``, which are found together."""
        found = df.agg(*[F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in values.items()])
        return found.unpivot([], [*values], "check", "actual")

    # Undated rows are summed before the first year.
    latest = lambda col: F.max_by(col, F.struct("year"))

    def expected(df: DataFrame, names: list[str]) -> DataFrame:
        per_check = F.explode(F.array(*[F.lit(n) for n in names])).alias("check")
        return df.agg(F.count(F.lit(1)).alias("expected")).select(per_check, "expected")

    rating_checks = ["ratings_in_movie_years", "ratings_in_user_years", "ratings_in_users",
                     "ratings_in_movies", "last_cumsum_ratings"]
    tag_checks = ["tags_in_movie_years", "tags_in_user_years", "last_cumsum_tags"]
    actual = reduce(DataFrame.unionByName, [
        actuals(movie_years, {"ratings_in_movie_years": F.sum("ratings_cnt"), "tags_in_movie_years": F.sum("tags_cnt")}),
        actuals(user_years, {"ratings_in_user_years": F.sum("ratings_cnt"), "tags_in_user_years": F.sum("tags_cnt")}),
        actuals(user_info, {"ratings_in_users": F.sum("user_ratings_cnt_all")}),
        actuals(movie_info, {"ratings_in_movies": F.sum("movie_ratings_cnt")}),
        actuals(year_info, {"last_cumsum_ratings": latest("cumsum_ratings_cnt"), "last_cumsum_tags": latest("cumsum_tags_cnt")}),
    ])
    want = expected(ratings, rating_checks).unionByName(expected(tags, tag_checks))
    return want.join(actual, "check", "left").select(
        "check", "expected", "actual", F.col("expected").eqNullSafe(F.col("actual")).alias("ok")
    )
