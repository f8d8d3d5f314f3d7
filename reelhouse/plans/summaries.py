"""Entity-by-year summaries and per-movie distributions.

Both facts are aggregated by (year, entity) on their own first, so the
full outer merge joins two pre-aggregated tables that are already
hash-partitioned on the join keys; no fact row crosses the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.rounding import rating_units, r2_mean_of_units
from reelhouse.functions.times import epoch_year
from reelhouse.operators.aggregates import frequency_list, value_histogram
from reelhouse.operators.joins import merge_facts
from reelhouse.operators.windows import recency_rank

SUMMARY_MEASURES = (
    "ratings_cnt", "avg_ratings", "min_rating_time", "max_rating_time",
    "tags_cnt", "min_tag_time", "max_tag_time",
)


def rating_year_partials(ratings: DataFrame, entity: str) -> DataFrame:
    """Per (year, entity): rows, non-NULL ratings, their exact sum in rating units
    and the first and last rating time.  Mergeable across deliveries."""
    return ratings.groupBy(epoch_year("rating_time").alias("year"), entity).agg(
        F.count(F.lit(1)).alias("ratings_cnt"),
        F.count(rating_units("rating")).alias("rated_cnt"),
        F.sum(rating_units("rating")).alias("ratings_units"),
        F.min("rating_time").alias("min_rating_time"),
        F.max("rating_time").alias("max_rating_time"),
    )


def tag_year_partials(tags: DataFrame, entity: str) -> DataFrame:
    """Per (year, entity): tag rows and the first and last tag time."""
    return tags.groupBy(epoch_year("tag_time").alias("year"), entity).agg(
        F.count(F.lit(1)).alias("tags_cnt"),
        F.min("tag_time").alias("min_tag_time"),
        F.max("tag_time").alias("max_tag_time"),
    )


def merge_year_partials(rating_side: DataFrame, tag_side: DataFrame, entity: str) -> DataFrame:
    """Full outer merge of the two sides on (year, entity).

    NULL years and NULL entities never match, so their groups stay separate
    rows.  A missing side gives count 0, mean 0 and NULL times.
    """
    r = rating_side.select(
        "year",
        entity,
        "ratings_cnt",
        F.coalesce(r2_mean_of_units(F.col("ratings_units"), F.col("rated_cnt")), F.lit(0.0)).alias("avg_ratings"),
        "min_rating_time",
        "max_rating_time",
    )
    merged = merge_facts(r, tag_side, ["year", entity], {"ratings_cnt": 0, "avg_ratings": 0.0, "tags_cnt": 0})
    return merged.select("year", entity, *SUMMARY_MEASURES)


def entity_year_summary(ratings: DataFrame, tags: DataFrame, entity: str) -> DataFrame:
    """Per entity and active year: rating count, R2 mean rating, tag count and
    first and last times of each kind."""
    return merge_year_partials(rating_year_partials(ratings, entity), tag_year_partials(tags, entity), entity)


def movie_year_summary(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per movie and active year (see ``entity_year_summary``)."""
    return entity_year_summary(ratings, tags, "movie_id")


def rank_user_years(user_years: DataFrame) -> DataFrame:
    """Add last_i_year: each user's rows numbered by year, latest first.

    A NULL year ranks last and, for an equal year, the row with ratings
    comes first.  NULL users share one numbering.
    """
    ranked = recency_rank(
        user_years,
        "user_id",
        [F.col("year").desc_nulls_last(), (F.col("ratings_cnt") > 0).desc(), F.col("tags_cnt").desc()],
        "last_i_year",
    )
    return ranked.select("last_i_year", "year", "user_id", *SUMMARY_MEASURES)


def user_years_of_sums(rating_sums: DataFrame, tag_sums: DataFrame) -> DataFrame:
    """``user_year_summary`` from the year partials of any number of deliveries, which are added up."""
    r = rating_sums.groupBy("year", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("ratings_cnt", "rated_cnt", "ratings_units")],
        F.min("min_rating_time").alias("min_rating_time"), F.max("max_rating_time").alias("max_rating_time"),
    )
    t = tag_sums.groupBy("year", "user_id").agg(
        F.sum("tags_cnt").alias("tags_cnt"), F.min("min_tag_time").alias("min_tag_time"), F.max("max_tag_time").alias("max_tag_time")
    )
    return rank_user_years(merge_year_partials(r, t, "user_id"))


def user_year_summary(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user and active year, with the year's recency rank for that user."""
    return rank_user_years(entity_year_summary(ratings, tags, "user_id"))


def rating_cells(ratings: DataFrame, entity: str = "movie_id") -> DataFrame:
    """Rating rows counted per (entity, year, rating value), with first and
    last time.  Both the year summary and the value histogram of an entity
    can be derived from these cells, so the fact table is scanned once."""
    return ratings.groupBy(entity, epoch_year("rating_time").alias("year"), "rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rating_time").alias("min_rating_time"),
        F.max("rating_time").alias("max_rating_time"),
    )


def tag_cells(tags: DataFrame, entity: str = "movie_id") -> DataFrame:
    """Tag rows counted per (entity, year, exact tag), with first and last time."""
    return tags.groupBy(entity, epoch_year("tag_time").alias("year"), "tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tag_time").alias("min_tag_time"),
        F.max("tag_time").alias("max_tag_time"),
    )


def rating_year_partials_of_cells(cells: DataFrame, entity: str) -> DataFrame:
    """``rating_year_partials`` computed from rating cells."""
    return cells.groupBy("year", entity).agg(
        F.sum("n").alias("ratings_cnt"),
        F.coalesce(F.sum(F.when(rating_units("rating").isNotNull(), F.col("n"))), F.lit(0).cast("long")).alias("rated_cnt"),
        F.sum(rating_units("rating") * F.col("n")).alias("ratings_units"),
        F.min("min_rating_time").alias("min_rating_time"),
        F.max("max_rating_time").alias("max_rating_time"),
    )


def tag_year_partials_of_cells(cells: DataFrame, entity: str) -> DataFrame:
    """``tag_year_partials`` computed from tag cells."""
    return cells.groupBy("year", entity).agg(
        F.sum("n").alias("tags_cnt"),
        F.min("min_tag_time").alias("min_tag_time"),
        F.max("max_tag_time").alias("max_tag_time"),
    )


def movie_layers_of_cells(r_cells: DataFrame, t_cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(movie_year_summary, movie_rating_dist, movie_tag_dist) from one set of
    cells per fact, for plans and refreshes that need all three."""
    years = merge_year_partials(
        rating_year_partials_of_cells(r_cells, "movie_id"), tag_year_partials_of_cells(t_cells, "movie_id"), "movie_id"
    )
    rating_dist = value_histogram(r_cells, "movie_id", "rating", "movie_ratings_dist", weight="n")
    tag_dist = frequency_list(t_cells, "movie_id", "tag", "movie_tags_dist", weight="n")
    return years, rating_dist, tag_dist


def movie_rating_dist(ratings: DataFrame) -> DataFrame:
    """Per rated movie (NULL movie one group): 'value(count)' histogram text."""
    return value_histogram(ratings, "movie_id", "rating", "movie_ratings_dist")


def movie_tag_dist(tags: DataFrame) -> DataFrame:
    """Per tagged movie (NULL movie one group): 'tag(count)' list, most used
    first.  Tags compare exactly.  The text is never cut."""
    return frequency_list(tags, "movie_id", "tag", "movie_tags_dist")
