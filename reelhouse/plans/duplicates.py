"""Catalog movies that are probably the same film under several ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normal_tag
from reelhouse.operators.components import components
from reelhouse.plans.dimensions import movie_dimension
from reelhouse.plans.refresh import refresh_warehouse, version_changes
from reelhouse.sources.warehouse import Warehouse


def movie_groups(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movie_id, group_id) for each movie that shares a title or an external id with another.

    Titles are compared in the normal form of tags, so case, white space and
    Unicode form do not matter.  Matches chain, and ``group_id`` is the smallest
    id of a group.  All movies with a common title or id are linked to the
    smallest of them, so a title that thousands share gives thousands of links,
    not millions.
    """
    ids = movie_dimension(movies, links)
    traits = movies.select("movie_id", F.lit("title").alias("trait"), normal_tag("title").alias("value"))
    for column in ("imdb_id", "tmdb_id"):
        traits = traits.union(ids.select("movie_id", F.lit(column), F.col(column).cast("string")))
    traits = traits.where("value is not null")
    first = traits.groupBy("trait", "value").agg(F.min("movie_id").alias("first"))
    return components(traits.join(first, ["trait", "value"]).select("movie_id", "first")).toDF("movie_id", "group_id")


def duplicate_movies(movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``movie_groups`` with the titles, ratings and tags of their movies."""
    groups = movie_groups(movies, links)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    counted = groups.join(sizes, "group_id").join(movies.select("movie_id", "title"), "movie_id")
    for feed, name in ((ratings, "ratings_cnt"), (tags, "tags_cnt")):
        counted = counted.join(feed.groupBy("movie_id").agg(F.count("*").alias(name)), "movie_id", "left")
    return counted.fillna(0, ["ratings_cnt", "tags_cnt"]).select(
        "group_id", "movie_id", "title", "group_size", "ratings_cnt", "tags_cnt"
    )


#: Load days, sums and tables in which no movie is named: they stay the same when movies are merged.
WITHOUT_MOVIES = ("deliveries", "user_rating_sums", "user_tag_sums", "user_year_summary", "user_profile", "report_top_users")
#: Sums for each movie, which the rows of several movies add up to.
MOVIE_SUMS = ("movie_rating_cells", "movie_tag_cells")


def moved_to_films(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the film (movie_id, group_id) in place of the movie; movies outside the groups stay."""
    moved = rows.join(groups, "movie_id", "left").withColumn("movie_id", F.coalesce("group_id", "movie_id"))
    return moved.select(*rows.columns)


def merged_inputs(inputs: Mapping[str, DataFrame], groups: DataFrame) -> dict[str, DataFrame]:
    """The four inputs with one film for each group (movie_id, group_id).

    Ratings and tags move to the film, none is dropped; of the catalog and its
    links, only those of the movie that gives the film its id stay.
    """
    events = {feed: moved_to_films(inputs[feed], groups) for feed in ("ratings", "tags")}
    others = groups.where("movie_id <> group_id")
    return events | {name: inputs[name].join(others, "movie_id", "left_anti").select(*inputs[name].columns) for name in ("movies", "links")}


def merge_in_warehouse(inputs: Mapping[str, DataFrame], plain: Warehouse, merged: Warehouse) -> DataFrame:
    """Refresh ``plain`` from the inputs and ``merged`` from the merged ones; the row changes of each table.

    The standing table ``film_movies`` of ``merged`` says which movies make up which film.
    What ``plain`` holds on users and load days is copied, and its sums for each
    movie are moved to the films, so that the merged events are not summed up again.
    """
    kept = merged.standing()
    notes = {"movie_id": "Movie of the catalog", "group_id": "The film that it is part of, named by its smallest movie id"}
    groups = kept.replace("dim", "film_movies", movie_groups(inputs["movies"], inputs["links"]), "Movies that are counted as one film", notes)
    merged.keep(kept)
    refresh_warehouse(inputs, plain)
    before = plain.version()
    known = {name: before.read(name) for name in WITHOUT_MOVIES} | {name: moved_to_films(before.read(name), groups) for name in MOVIE_SUMS}
    refresh_warehouse(merged_inputs(inputs, groups), merged, known)
    return version_changes(before, merged.version())
