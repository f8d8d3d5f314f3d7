"""One delivery added to every stored layer, without reading the history again.

New rows are appended to the facts, and their sums to the sums behind the
summaries.  Only the movies, users and years that a delivery touches are
computed anew, from the stored sums, and take the place of their old rows.  The
few rows per genre and year, and the reports, follow from the stored tables.
The result is published as a whole, together with the load days it covers, so a
stopped run has no effect and a repeated one finds nothing left to do.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import load_day
from reelhouse.operators.matching import row_changes, with_keys
from reelhouse.plans import facts
from reelhouse.plans.incremental import DeliveryChanged
from reelhouse.plans.refresh import (
    SUMS, TABLES, delivered_days, layer_builders, reconcile, refresh_warehouse, side_by_side, store_layer, sum_builders, version_changes,
)
from reelhouse.session import fresh_dir, stored, use_utc
from reelhouse.sources.warehouse import Draft, Warehouse

FACTS = ("typed_ratings", "typed_tags")
#: Keys whose rows are replaced together, for every table that is updated in part.
KEYS = {
    "movie_year_summary": ("year", "movie_id"), "movie_rating_dist": ("movie_id",), "movie_tag_dist": ("movie_id",), "movie_profile": ("movie_id",),
    "user_year_summary": ("user_id",), "user_profile": ("user_id",), "genre_profile": ("genre",), "year_profile": ("year",),
}


class RefreshDiffers(RuntimeError):
    """Raised when stored tables are not what a full refresh would give."""


def apply_delivery(warehouse: Warehouse, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the rows of new load days; (table, row_count, new_rows, gone_rows) for each table.

    ``ratings`` and ``tags`` tell their load time in ``loaded_at``.  Days that
    the served version holds already are skipped; if one arrives with another
    number of rows, ``DeliveryChanged`` is raised and nothing happens.
    """
    spark = use_utc(warehouse.spark)
    before = warehouse.version()
    known = before.read("deliveries").withColumnRenamed("rows", "before")
    days = stored(delivered_days(ratings, tags).join(known, "delivery", "left"), "days")
    changed = days.where("rows <> before").orderBy("delivery").first()
    if changed:
        raise DeliveryChanged(f"{changed.delivery} was applied with {changed.before} rows and now has {changed.rows}")
    new = days.where("before is null").select("delivery", "rows")
    if new.isEmpty():
        return spark.createDataFrame([(table, before.read(table).count(), 0, 0) for _, table in TABLES], "table string, row_count long, new_rows long, gone_rows long")

    draft, touched = _updated(before.warehouse, ratings, tags, new)
    report = stored(reduce(DataFrame.union, [_changes(table, before.read(table), draft.read(table), touched) for _, table in TABLES]), "changes")
    warehouse.publish(draft)
    return report


def _updated(warehouse: Warehouse, ratings: DataFrame, tags: DataFrame, days: DataFrame) -> tuple[Draft, dict[str, DataFrame]]:
    """The next version with the rows of some load days, and the keys that they touch."""
    before = warehouse.version()
    draft = Draft(warehouse, before.number, before.tables)
    draft.append("deliveries", days)
    arrived = lambda feed: feed.withColumn("delivery", load_day("loaded_at")).join(days, "delivery", "left_semi")
    new_ratings = draft.append("typed_ratings", facts.typed_ratings(arrived(ratings)))
    new_tags = draft.append("typed_tags", facts.typed_tags(arrived(tags)))
    sums = sum_builders(new_ratings, new_tags)
    new = side_by_side(lambda name: draft.append(name, sums[name]()), sums)

    keys = lambda sides, *columns: stored(reduce(DataFrame.union, [new[side].select(*columns) for side in sides]).distinct(), "touched")
    movie_years = keys(("movie_rating_cells", "movie_tag_cells"), "year", "movie_id")
    touched = {"movie_id": movie_years.select("movie_id").distinct(), "user_id": keys(("user_rating_sums", "user_tag_sums"), "user_id")}

    # The touched movies and users as if there were no others.
    part = {name: with_keys(draft.read(name), touched[key], [key]) for name, key in SUMS.items()}
    build = layer_builders(part)
    draft.upsert("movie_year_summary", with_keys(build["movie_year_summary"](), movie_years, ["year", "movie_id"]), KEYS["movie_year_summary"])
    part["movie_year_summary"] = with_keys(draft.read("movie_year_summary"), touched["movie_id"], ["movie_id"])
    upsert = lambda table: draft.upsert(table, build[table](), KEYS[table])
    for tables in (("user_year_summary", "movie_rating_dist", "movie_tag_dist"), ("user_profile", "movie_profile")):
        part |= side_by_side(upsert, tables)

    whole = {table: draft.read(table) for _, table in TABLES}
    build = layer_builders(whole)
    side_by_side(lambda table: draft.upsert(table, build[table]().exceptAll(before.read(table)), KEYS[table]), ("genre_profile", "year_profile"))
    whole |= {table: draft.read(table) for table in ("genre_profile", "year_profile")}
    side_by_side(lambda table: store_layer(draft, "ads", table, build[table]()), [table for layer, table in TABLES if layer == "ads"])
    reconcile(draft, whole)
    return draft, touched


def _changes(table: str, before: DataFrame, after: DataFrame, touched: Mapping[str, DataFrame]) -> DataFrame:
    """``row_changes``, looked for only where a delivery can have made any."""
    if table in FACTS:
        rows = F.lit(before.count()).cast("long")
        return after.agg(F.lit(table).alias("table"), F.count("*").alias("row_count"), F.count("*") - rows, F.lit(0).cast("long"))
    key = next((k for k in KEYS.get(table, ()) if k in touched), None)
    if key is None:
        return row_changes(table, before, after)
    found = row_changes(table, with_keys(before, touched[key], [key]), with_keys(after, touched[key], [key]))
    return found.withColumn("row_count", F.lit(after.count()).cast("long"))


def compare_with_refresh(warehouse: Warehouse, inputs: Mapping[str, DataFrame]) -> None:
    """Refresh a second warehouse from ``inputs``; raises ``RefreshDiffers`` if a served table holds other rows."""
    fresh = Warehouse(warehouse.spark, fresh_dir(warehouse.spark, "comparison"), f"{warehouse.name}_comparison")
    refresh_warehouse(inputs, fresh)
    changes = version_changes(fresh.version(), warehouse.version()).where("new_rows > 0 or gone_rows > 0")
    differing = [f"{r.table} ({r.new_rows} more, {r.gone_rows} missing)" for r in changes.collect()]
    if differing:
        raise RefreshDiffers("not as after a full refresh: " + ", ".join(differing))
