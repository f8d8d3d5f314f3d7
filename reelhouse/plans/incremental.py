"""Incremental maintenance of the year summaries, user profiles and current ratings.

A delivery is the set of rows whose ``loaded_at`` falls on one UTC day.
Each store keeps mergeable accumulators (row counts, exact rating sums in
whole units, first and last times) per (year, entity) for each fact side,
plus a log of applied deliveries.  Applying deliveries merges their partial
aggregates into the accumulators of the (year, entity) keys they touch and
upserts only those rows; deliveries already in the log are skipped, so
applying one twice has no effect.  Two-decimal means are derived from the
exact sums, never merged from rounded means.  The log keeps each day's row
count: if a day comes again with other rows, ``DeliveryChanged`` is raised, as
its new rows could not be told from those already merged.

Accumulators and profiles are keyed change logs
(``reelhouse.sources.changelog``): every apply is one batch, numbered by
the store's version.  A batch is written in full before the deliveries are
logged, and reads only ever see logged versions, so a run stopped at any
point leaves the previous version current and can simply be repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.times import load_day
from reelhouse.operators.matching import with_keys
from reelhouse.plans.analysis import latest_rating_per_pair
from reelhouse.plans.comments import column_comment
from reelhouse.plans.profiles import user_profile
from reelhouse.plans.summaries import (
    merge_year_partials, rank_user_years, rating_year_partials, tag_year_partials,
)
from reelhouse.session import path_exists, use_utc
from reelhouse.sources import changelog
from reelhouse.sources.warehouse import Warehouse

# How each accumulator column merges across deliveries.
RATING_MERGE = {
    "ratings_cnt": F.sum, "rated_cnt": F.sum, "ratings_units": F.sum,
    "min_rating_time": F.min, "max_rating_time": F.max,
}
TAG_MERGE = {"tags_cnt": F.sum, "min_tag_time": F.min, "max_tag_time": F.max}


class DeliveryChanged(ValueError):
    """Raised when a load day that was applied before arrives with more or fewer rows."""


def _merge(old: DataFrame | None, new: DataFrame, keys: list[str], how: dict) -> DataFrame:
    both = new if old is None else old.select(*new.columns).unionByName(new)
    return both.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in how.items()])


class DeliveryStore:
    """(year, entity) accumulators kept as change logs, with a delivery log."""

    def __init__(self, spark: SparkSession, root: str, entity: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self.entity = entity
        self.keys = ["year", entity]

    def _part(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def _log(self) -> str:
        return f"{self.root}/applied"

    def applied(self) -> DataFrame:
        """Applied deliveries: (delivery date, its rows, version that applied it)."""
        if not path_exists(self.spark, self._log):
            return self.spark.createDataFrame([], "delivery date, rows bigint, version int")
        return self.spark.read.parquet(self._log)

    def version(self) -> int:
        """The current version, 0 when nothing was applied yet."""
        row = self.applied().agg(F.max("version").alias("v")).first()
        return row.v or 0

    def _pending(self, rows: DataFrame, applied: DataFrame) -> DataFrame:
        tagged = rows.withColumn("delivery", load_day("loaded_at"))
        return tagged.join(applied.select("delivery"), "delivery", "left_anti")

    def _new_deliveries(self, applied: DataFrame, *feeds: DataFrame) -> DataFrame:
        """(delivery, rows) of the days not applied yet, after checking the others."""
        days = feeds[0].select(load_day("loaded_at").alias("delivery"))
        for feed in feeds[1:]:
            days = days.unionByName(feed.select(load_day("loaded_at").alias("delivery")))
        days = days.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"))
        before = applied.select("delivery", F.col("rows").alias("before"))
        changed = days.join(before, "delivery").where("rows <> before").orderBy("delivery").first()
        if changed:
            raise DeliveryChanged(f"{changed.delivery} was applied with {changed.before} rows and now has {changed.rows}")
        return days.join(before, "delivery", "left_anti")

    def _current(self, name: str, version: int, only: DataFrame | None = None) -> DataFrame | None:
        return changelog.current(self.spark, self._part(name), self.keys, upto=version, only=only)

    def _upsert(self, name: str, changes: DataFrame, how: dict, old: int, new: int) -> None:
        # The delivery's partials both select the stored rows and merge
        # with them; keep them for the write.
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = self._current(name, old, only=changes) if old else None
            changelog.publish(_merge(stored, changes, self.keys, how), self._part(name), new)
        finally:
            changes.unpersist()

    def apply(self, ratings: DataFrame, tags: DataFrame) -> int:
        """Merge every delivery in ``ratings``/``tags`` not applied before.

        Returns the new current version (unchanged when nothing is new).
        """
        # The pending rows (one delivery's worth) feed several writes; keep
        # them for the duration of the apply (lost blocks are recomputed).
        applied = self.applied()
        deliveries = self._new_deliveries(applied, ratings, tags)
        new_r = self._pending(ratings, applied).persist(StorageLevel.MEMORY_AND_DISK)
        new_t = self._pending(tags, applied).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if deliveries.isEmpty():
                return self.version()
            old = self.version()
            new = old + 1
            self._upsert("ratings_acc", rating_year_partials(new_r, self.entity), RATING_MERGE, old, new)
            self._upsert("tags_acc", tag_year_partials(new_t, self.entity), TAG_MERGE, old, new)
            self._after_merge(new_r, new_t, new)
            deliveries.withColumn("version", F.lit(new)).write.mode("append").parquet(self._log)
            return new
        finally:
            new_r.unpersist()
            new_t.unpersist()

    def _after_merge(self, new_r: DataFrame, new_t: DataFrame, new: int) -> None:
        """Hook for stores that maintain tables derived from the accumulators."""

    def _accumulators(self, version: int, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Both accumulator sides as of ``version`` (empty tables when unset)."""
        r = self._current("ratings_acc", version, only)
        t = self._current("tags_acc", version, only)
        if r is None:
            r = self.spark.createDataFrame(
                [], f"year int, {self.entity} bigint, ratings_cnt bigint, rated_cnt bigint, "
                "ratings_units bigint, min_rating_time bigint, max_rating_time bigint"
            )
        if t is None:
            t = self.spark.createDataFrame(
                [], f"year int, {self.entity} bigint, tags_cnt bigint, min_tag_time bigint, max_tag_time bigint"
            )
        return r, t

    def year_summary(self) -> DataFrame:
        """The (year, entity) summary of everything applied so far."""
        v = self.version()
        if not v:
            raise ValueError("no delivery has been applied yet")
        return merge_year_partials(*self._accumulators(v), self.entity)

    def compact(self) -> None:
        """Snapshot the change logs at the current version, so reads skip
        the batches before it."""
        v = self.version()
        for name in ("ratings_acc", "tags_acc"):
            changelog.compact(self.spark, self._part(name), self.keys, upto=v)


class MovieYearStore(DeliveryStore):
    """The movie-year summary kept current by merging deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "movie_id")


class UserProfileStore(DeliveryStore):
    """User profiles refreshed only for users touched by a delivery.

    After merging a delivery's accumulators, the profiles of the users with
    rows in it are recomputed from all their accumulated (year, user) rows
    and upserted by user_id (NULL user being one user).  Other users' rows
    are neither recomputed nor written.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "user_id")

    def _after_merge(self, new_r: DataFrame, new_t: DataFrame, new: int) -> None:
        touched = new_r.select("user_id").union(new_t.select("user_id")).distinct()
        r, t = self._accumulators(new, only=touched)
        refreshed = user_profile(rank_user_years(merge_year_partials(r, t, "user_id")))
        changelog.publish(refreshed, self._part("profile"), new)

    def profiles(self) -> DataFrame:
        """The current profile of every user seen so far."""
        v = self.version()
        if not v:
            raise ValueError("no delivery has been applied yet")
        return changelog.current(self.spark, self._part("profile"), ["user_id"], upto=v)

    def compact(self) -> None:
        super().compact()
        changelog.compact(self.spark, self._part("profile"), ["user_id"], upto=self.version())


PAIR = ("user_id", "movie_id")


def keep_latest_ratings(warehouse: Warehouse, ratings: DataFrame) -> DataFrame:
    """Merge a delivery into the standing table ``latest_ratings``, and return it.

    Only pairs of a user and a movie that the delivery names are compared with
    their stored rows and replaced.  Keeping the latest row of each is
    idempotent, so a delivery that comes again changes nothing.
    """
    draft = warehouse.standing()
    rows = ratings.select(*PAIR, "rating", "rating_time", "loaded_at")
    if "latest_ratings" in draft.tables:
        draft.upsert("latest_ratings", latest_rating_per_pair(with_keys(draft.read("latest_ratings"), rows, PAIR).union(rows)), PAIR)
    else:
        latest = latest_rating_per_pair(rows)
        draft.replace("dwd", "latest_ratings", latest, "Current rating of each user for each movie", {c: column_comment(c) for c in latest.columns})
    warehouse.keep(draft)
    return draft.read("latest_ratings")
