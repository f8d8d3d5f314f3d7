"""Job entry points: each takes a session and the folder holding the four
inputs (``ratings``, ``tags``, ``movies``, ``links`` as Parquet) and returns
the result as a DataFrame, computed from the whole inputs.

Each entry point pins the session time zone to UTC and builds its plan from
the typed facts, exactly as the stored warehouse layers are built, so a
single report can be recomputed on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import (
    affinity, analysis, approximate, audiences, coordination, dictionary, dimensions, duplicates, erasure, facts, incremental, profiles,
    quality, recommendations, refresh, reports, serving, summaries, training, trends,
)
from reelhouse.session import fresh_dir, use_utc
from reelhouse.sources.inputs import read_input, read_inputs
from reelhouse.sources.warehouse import Warehouse


class Layers:
    """Lazily built warehouse layers over one input folder.

    Each layer is a DataFrame built once per job, so a plan that uses a
    layer twice shares one subtree (and Spark reuses its exchanges).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._get("raw_" + name, lambda: read_input(self.spark, self.folder, name))

    @property
    def ratings(self) -> DataFrame:
        return self._get("ratings", lambda: facts.typed_ratings(self.raw("ratings")))

    @property
    def tags(self) -> DataFrame:
        return self._get("tags", lambda: facts.typed_tags(self.raw("tags")))

    @property
    def movies(self) -> DataFrame:
        return self.raw("movies")

    @property
    def links(self) -> DataFrame:
        return self.raw("links")

    @property
    def dimension(self) -> DataFrame:
        return self._get("dimension", lambda: dimensions.movie_dimension(self.movies, self.links))

    @property
    def bridge(self) -> DataFrame:
        return self._get("bridge", lambda: dimensions.movie_genre_bridge(self.movies))

    @property
    def movie_years(self) -> DataFrame:
        return self._get("movie_years", lambda: summaries.movie_year_summary(self.ratings, self.tags))

    @property
    def user_years(self) -> DataFrame:
        return self._get("user_years", lambda: summaries.user_year_summary(self.ratings, self.tags))

    @property
    def rating_dist(self) -> DataFrame:
        return self._get("rating_dist", lambda: summaries.movie_rating_dist(self.ratings))

    @property
    def tag_dist(self) -> DataFrame:
        return self._get("tag_dist", lambda: summaries.movie_tag_dist(self.tags))

    @property
    def user_info(self) -> DataFrame:
        return self._get("user_info", lambda: profiles.user_profile(self.user_years))

    @property
    def movie_info(self) -> DataFrame:
        return self._get(
            "movie_info", lambda: profiles.movie_profile(self.movie_years, self.rating_dist, self.tag_dist)
        )

    @property
    def genre_info(self) -> DataFrame:
        return self._get("genre_info", lambda: profiles.genre_profile(self.movie_years, self.bridge))

    @property
    def year_info(self) -> DataFrame:
        return self._get("year_info", lambda: profiles.year_profile(self.movie_years, self.user_years))


# Facts and dimensions


def typed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating fact: every input row, renamed and leniently cast."""
    return Layers(spark, folder).ratings


def typed_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tag fact: every input row, tag text untouched."""
    return Layers(spark, folder).tags


def movie_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Movie dimension with integer external ids."""
    return Layers(spark, folder).dimension


def movie_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-to-genre bridge, one row per list item."""
    return Layers(spark, folder).bridge


def movie_genre_lookup(spark: SparkSession, folder: str, movie_id: int | None = None) -> DataFrame:
    """Bridge rows of one movie (default: the smallest catalog id)."""
    return dimensions.movie_genre_lookup(Layers(spark, folder).movies, movie_id)


def movie_external_links(spark: SparkSession, folder: str) -> DataFrame:
    """External page URLs per movie-dimension row."""
    return dimensions.movie_external_links(Layers(spark, folder).dimension)


# Summaries and profiles


def movie_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and active year summary."""
    return Layers(spark, folder).movie_years


def user_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and active year summary with recency rank."""
    return Layers(spark, folder).user_years


def movie_rating_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Rating histogram text per movie."""
    return Layers(spark, folder).rating_dist


def movie_tag_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Tag frequency text per movie."""
    return Layers(spark, folder).tag_dist


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All-time user profile."""
    return Layers(spark, folder).user_info


def movie_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All-time movie profile."""
    return Layers(spark, folder).movie_info


def genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All-time genre profile."""
    return Layers(spark, folder).genre_info


def year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year profile with running totals and user cohorts."""
    return Layers(spark, folder).year_info


# Reports and their serving forms


def report_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Annual and cumulative rating volume and mean rating, year as 'YYYY-01-01'."""
    return reports.report_year_ratings(Layers(spark, folder).year_info)


def report_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies, mean rating, ratings and tags per genre."""
    return reports.report_genre_counts(Layers(spark, folder).genre_info)


def report_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most rated movies with title, genres, mean, count and histogram."""
    layers = Layers(spark, folder)
    return reports.report_top_movies(reports.most_rated_movies(layers.movie_years, layers.ratings), layers.dimension)


def report_year_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active, rating and tagging users per year, year as 'YYYY-01-01'."""
    return reports.report_year_users(Layers(spark, folder).year_info)


def report_year_user_status(spark: SparkSession, folder: str) -> DataFrame:
    """First-time and last-seen users per year, year as four digits."""
    return reports.report_year_user_status(Layers(spark, folder).year_info)


def report_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 users with the most ratings and their latest-year counts."""
    return reports.report_top_users(Layers(spark, folder).user_info)


def serving_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The annual rating report in serving types (year as a date-time)."""
    return serving.serving_year_ratings(report_year_ratings(spark, folder))


def serving_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The genre report in serving types (genre at most 20 characters)."""
    return serving.serving_genre_counts(report_genre_counts(spark, folder))


def serving_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The top-movie report in serving types (texts at most 200 characters)."""
    return serving.serving_top_movies(report_top_movies(spark, folder))


def serving_year_users(spark: SparkSession, folder: str) -> DataFrame:
    """The annual user report in serving types (year as a date-time)."""
    return serving.serving_year_users(report_year_users(spark, folder))


def serving_year_user_status(spark: SparkSession, folder: str) -> DataFrame:
    """The user status report in serving types (year as an integer)."""
    return serving.serving_year_user_status(report_year_user_status(spark, folder))


def serving_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The top-user report in serving types (times as date-times, '-' as NULL)."""
    return serving.serving_top_users(report_top_users(spark, folder))


# Data quality checks


def rating_quarantine(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stores clean and unusable rating rows; returns the unusable ones with the first rule broken."""
    split = quality.split_ratings(Layers(spark, folder).raw("ratings"))
    return quality.store_split(warehouse or new_warehouse(spark), "ratings", *split)


def tag_quarantine(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stores clean and unusable tag rows; returns the unusable ones with the first rule broken."""
    split = quality.split_tags(Layers(spark, folder).raw("tags"))
    return quality.store_split(warehouse or new_warehouse(spark), "tags", *split)


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: rows, unusable rows, repeats and days since the delivery before."""
    layers = Layers(spark, folder)
    return quality.delivery_log(layers.raw("ratings"), layers.raw("tags"))


def link_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows whose present external ids fail the lenient integer cast."""
    return quality.link_cast_failures(Layers(spark, folder).links)


def duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events delivered more than once, with copies and load times."""
    return quality.duplicate_ratings(Layers(spark, folder).raw("ratings"))


def orphan_activity_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids with activity but no catalog row, with their counts."""
    layers = Layers(spark, folder)
    return quality.orphan_activity_movies(layers.ratings, layers.tags, layers.movies, layers.links)


def idle_catalog_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that no rating or tag refers to."""
    layers = Layers(spark, folder)
    return quality.idle_catalog_movies(layers.ratings, layers.tags, layers.movies)


def duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Movies without exactly one link row, and links outside the catalog."""
    layers = Layers(spark, folder)
    return quality.duplicate_links(layers.movies, layers.links)


def genre_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose genre list breaks the genre vocabulary, with the first problem."""
    return quality.genre_list_check(Layers(spark, folder).movies)


def rating_time_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and tag rows per event year and load year."""
    layers = Layers(spark, folder)
    return quality.rating_time_domain(layers.raw("ratings"), layers.raw("tags"))


def activity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and tag counts reconciled across the warehouse layers."""
    layers = Layers(spark, folder)
    return quality.activity_reconciliation(
        layers.ratings, layers.tags, layers.movie_years, layers.user_years,
        layers.user_info, layers.movie_info, layers.year_info,
    )


# Analyses


def genre_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and year: active movies, ratings, two-stage mean and tags."""
    layers = Layers(spark, folder)
    return profiles.genre_year_activity(layers.movie_years, layers.bridge)


def user_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Users per first-activity year, counted in each later active year."""
    layers = Layers(spark, folder)
    return analysis.user_cohort_activity(layers.ratings, layers.tags)


def user_active_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Users with idle years between their first and last active year."""
    layers = Layers(spark, folder)
    return analysis.user_active_year_gaps(layers.ratings, layers.tags)


def yearly_new_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies first rated per year and the running total of rated movies."""
    return analysis.yearly_new_movies(Layers(spark, folder).ratings)


def yearly_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the 10 most rated movies with count, mean and title."""
    layers = Layers(spark, folder)
    return analysis.yearly_top_movies(layers.movie_years, layers.movies)


def yearly_rating_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year and rating value with their share of the year."""
    return analysis.yearly_rating_values(Layers(spark, folder).ratings)


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: ratings, exact two-decimal mean, last rating time."""
    layers = Layers(spark, folder)
    return analysis.user_genre_affinity(layers.ratings, layers.movies)


def genre_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, the 10 most used tags on its movies."""
    layers = Layers(spark, folder)
    return analysis.genre_top_tags(layers.tags, layers.movies)


def tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct tag with uses, movies, users and first and last use."""
    return analysis.tag_usage(Layers(spark, folder).tags)


def movie_tag_dist_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, tag counts after folding case, white space and Unicode form."""
    return analysis.movie_tag_dist_normalized(Layers(spark, folder).tags)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: ratings, tags, active users and mean rating."""
    layers = Layers(spark, folder)
    return analysis.monthly_activity(layers.ratings, layers.tags)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, single-stage rating statistics over raw ratings."""
    return analysis.movie_rating_stats(Layers(spark, folder).ratings)


def movie_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, the exact median rating."""
    return analysis.movie_rating_median(Layers(spark, folder).ratings)


def user_rating_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, row count and ascending rating histogram text."""
    return analysis.user_rating_dist(Layers(spark, folder).ratings)


def latest_user_ratings(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current rating of each user for each movie (re-ratings replace), kept in a stored table."""
    return incremental.keep_latest_ratings(warehouse or new_warehouse(spark), Layers(spark, folder).raw("ratings"))


def genre_rating_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog genre, its movies' ratings and their histogram text."""
    layers = Layers(spark, folder)
    return trends.genre_rating_dist(layers.ratings, layers.movies)


def user_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per tagging user: tags, distinct tags, tagged movies, first and last time."""
    return trends.user_tag_profile(Layers(spark, folder).tags)


def movie_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and rated year, with the change since the previous rated year."""
    return trends.movie_year_trend(Layers(spark, folder).movie_years)


def catalog_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog genre item: movies, active movies and idle movies."""
    layers = Layers(spark, folder)
    return trends.catalog_genre_counts(layers.movies, layers.ratings, layers.tags)


def user_genre_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the most rated genre in the first and the latest rating year."""
    layers = Layers(spark, folder)
    return trends.user_genre_drift(layers.ratings, layers.movies)


def tag_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: tag rows, distinct tags, first-used tags and tagging users."""
    return trends.tag_year_activity(Layers(spark, folder).tags)


def user_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sessions per user: runs of ratings less than an hour apart."""
    return trends.user_rating_sessions(Layers(spark, folder).ratings)


def movie_rerating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, re-rating users and the mean change from first to latest rating."""
    return trends.movie_rerating_changes(Layers(spark, folder).raw("ratings"))


def user_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and rated year, the yearly mean and its change since the previous rated year."""
    return trends.user_rating_drift(Layers(spark, folder).user_years)


def duplicate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that share a title or an external id, in groups, with their activity."""
    layers = Layers(spark, folder)
    return duplicates.duplicate_movies(layers.movies, layers.links, layers.ratings, layers.tags)


# Recommendations, suggestions and their inputs


def movie_recommendations(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per user, the ten unrated catalog movies with the highest predicted ratings."""
    layers = Layers(spark, folder)
    return recommendations.movie_recommendations(layers.raw("ratings"), layers.movies, warehouse or new_warehouse(spark))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog movie, the ten others whose raters overlap most with its own."""
    layers = Layers(spark, folder)
    return affinity.similar_movies(layers.ratings, layers.movies)


def tag_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Tags to suggest to someone who has entered others, from sets that many movies have."""
    return affinity.tag_suggestions(Layers(spark, folder).tags)


def coordinated_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rate the same movies alike on the same days, with their groups."""
    return coordination.coordinated_raters(quality.split_ratings(Layers(spark, folder).raw("ratings"))[0])


def genre_audience_overlap(
    spark: SparkSession, folder: str, from_year: int = 2013, to_year: int = 2022, warehouse: Warehouse | None = None
) -> DataFrame:
    """Per two genres, estimates of their audiences and of the users they share, over a span of years."""
    layers = Layers(spark, folder)
    stored = audiences.store_genre_audiences(warehouse or new_warehouse(spark), layers.ratings, layers.movies)
    return audiences.genre_audience_overlap(stored, from_year, to_year)


def rating_training_set(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every usable rating with what was known about its user and movie before, as a stored table."""
    layers = Layers(spark, folder)
    rows = training.rating_training_set(quality.split_ratings(layers.raw("ratings"))[0], quality.split_tags(layers.raw("tags"))[0])
    return training.store_training_set(warehouse or new_warehouse(spark), rows)


# Approximate dashboard figures


def approx_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters, taggers and users per year."""
    layers = Layers(spark, folder)
    return approximate.approx_users_per_year(layers.ratings, layers.tags)


def approx_movie_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rating rows and estimated distinct raters per movie."""
    return approximate.approx_movie_raters(Layers(spark, folder).ratings)


def approx_movie_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median and 90th-percentile rating per movie."""
    return approximate.approx_movie_rating_quantiles(Layers(spark, folder).ratings)


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most used tags with their use counts."""
    return approximate.approx_top_tags(Layers(spark, folder).tags)


# Whole-warehouse jobs


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A warehouse in a new folder below the shared root, with its own
    database names in the session catalog."""
    return Warehouse(spark, fresh_dir(spark, label), name=f"reelhouse_{uuid.uuid4().hex[:8]}")


def warehouse_refresh(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild every stored layer from the inputs; (table, row_count) per table."""
    use_utc(spark)
    return refresh.refresh_warehouse(read_inputs(spark, folder), warehouse or new_warehouse(spark))


def user_erasure(
    spark: SparkSession, folder: str, users: Sequence[int] = (11,), warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove users from every stored table after a refresh from the inputs; changed rows per table."""
    warehouse = warehouse or new_warehouse(spark)
    warehouse_refresh(spark, folder, warehouse)
    return erasure.erase_users(warehouse, users)


def merge_duplicate_movies(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The warehouse with duplicate movies counted as one film, stored beside the unmerged one; changed rows per table."""
    return duplicates.merge_in_warehouse(read_inputs(use_utc(spark), folder), warehouse or new_warehouse(spark), new_warehouse(spark, "merged"))


def warehouse_dictionary(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every column of every stored table with type and comments, after a refresh from the inputs."""
    warehouse = warehouse or new_warehouse(spark)
    warehouse_refresh(spark, folder, warehouse)
    return dictionary.warehouse_dictionary(warehouse)
