"""Training rows for rating models: every rating with what was known just before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.matching import with_keys
from reelhouse.sources.warehouse import Warehouse

#: Seconds of one stretch of time; the events of a movie or user within it are read in order by one task.
STRETCH = 30 * 86400


def known_before(rows: DataFrame, entity: str, stretches: DataFrame, sums: dict[str, Column], last: str | None = None) -> DataFrame:
    """``rows`` (entity, time, stretch, ...) with sums, and the last non-NULL value, over all rows of the entity with a smaller time.

    ``stretches`` holds the same sums, and the last value, for each entity and
    stretch of time.  Rows start from what the stretches before theirs hold,
    so a movie with a large share of all ratings is spread over many tasks.
    """
    before = Window.partitionBy(entity).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(entity, "stretch").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_all_{c}") for c in sums]
    start += [F.last(last, ignorenulls=True).over(before).alias("_last")] if last else []
    known = {c: F.coalesce(F.sum(value).over(inside), F.lit(0)) for c, value in sums.items()}
    known |= {f"_in_{last}": F.last(last, ignorenulls=True).over(inside)} if last else {}
    found = rows.withColumns(known).join(stretches.select(entity, "stretch", *start), [entity, "stretch"])
    found = found.withColumns({c: F.col(c) + F.col(f"_all_{c}") for c in sums}).drop(*[f"_all_{c}" for c in sums])
    return found.withColumn(last, F.coalesce(f"_in_{last}", "_last")).drop(f"_in_{last}", "_last") if last else found


def rating_training_set(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per rating event, with counts and means of earlier ratings by its user and of its movie, and the movie's earlier tags.

    ``ratings`` and ``tags`` are usable rows; those that repeat an event count
    once.  Events of the same second do not see each other.  Events are dealt
    out twice, by user and by movie, and all else that moves is summed up.

    Joins drop rows without keys, but only where they stand in the plan.  These
    rows are left out at once, so that all uses of the events, and all of the
    tags, are alike and share one scan and one exchange.
    """
    stretch = lambda time: F.floor(F.col(time) / STRETCH).alias("stretch")
    events = ratings.select("user_id", "movie_id", "rating", F.col("rating_time").alias("time"), stretch("rating_time"))
    events = events.where("user_id is not null and movie_id is not null and stretch is not null").repartition("user_id", "stretch").distinct()
    # Whole half stars keep the sums exact in any order.
    one, halves = F.lit(1).cast("long"), (F.col("rating") * 2).cast("long")
    by_user = {"user_ratings": one, "_user_sum": halves}
    total = lambda sums: [F.sum(value).alias(c) for c, value in sums.items()]
    user = known_before(events, "user_id", events.groupBy("user_id", "stretch").agg(*total(by_user)), by_user)
    tagged = with_keys(tags, ratings, ["movie_id"]).select("user_id", "movie_id", "tag", F.col("tag_time").alias("time"), stretch("tag_time"))
    tagged = tagged.where("movie_id is not null and stretch is not null").distinct()
    tagged = tagged.groupBy("movie_id", "stretch", "time").agg(F.count("*").alias("_tags"), F.min("tag").alias("last_tag"))
    # Ratings and tags of a movie stand in one order of time; tags have no rating.
    rated = F.col("rating").isNotNull().cast("long")
    by_movie = {"movie_ratings": rated, "_movie_sum": F.coalesce(halves, F.lit(0)), "movie_tags": F.coalesce("_tags", F.lit(0))}
    stretches = events.groupBy("movie_id", "stretch").agg(F.count("*").alias("movie_ratings"), F.sum(halves).alias("_movie_sum"))
    tag_stretches = tagged.groupBy("movie_id", "stretch").agg(F.sum("_tags").alias("movie_tags"), F.max_by("last_tag", "time").alias("last_tag"))
    stretches = stretches.join(tag_stretches, ["movie_id", "stretch"], "full").fillna(0, [*by_movie])
    both = known_before(user.unionByName(tagged, allowMissingColumns=True), "movie_id", stretches, by_movie, "last_tag")
    mean = lambda total, count: F.when(F.col(count) > 0, F.col(total) / 2 / F.col(count))
    return both.where("rating is not null").select(
        "user_id", "movie_id", "rating", F.col("time").alias("rating_time"), "user_ratings", mean("_user_sum", "user_ratings").alias("user_mean"),
        "movie_ratings", mean("_movie_sum", "movie_ratings").alias("movie_mean"), "movie_tags", "last_tag",
    )


def store_training_set(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Keep the training rows as a standing table; returns them read back."""
    notes = {
        "user_id": "Who rated", "movie_id": "What was rated", "rating": "Stars", "rating_time": "When, in epoch seconds",
        "user_ratings": "Earlier ratings by the user", "user_mean": "Their mean", "movie_ratings": "Earlier ratings of the movie", "movie_mean": "Their mean",
        "movie_tags": "Earlier tags of the movie", "last_tag": "The latest of them",
    }
    draft = warehouse.standing()
    stored = draft.replace("dwt", "rating_training_set", rows, "Ratings with what was known before them", notes)
    warehouse.keep(draft)
    return stored
