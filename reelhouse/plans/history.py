"""The movie catalog over time: what was delivered, and until when it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored
from reelhouse.sources.warehouse import Warehouse

TABLE = "catalog_history"
NOTES = {
    "movie_id": "Movie", "title": "Title as delivered", "genres": "Genres as delivered",
    "valid_from": "Day of the first delivery that says so", "valid_to": "Day of the first delivery that does not, if there is one",
}


def catalog_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The catalog (movie_id, title, genres) as it was delivered last on or before a day."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(held).select("movie_id", "title", "genres")


def apply_catalog(warehouse: Warehouse, movies: DataFrame, day: dt.date) -> DataFrame:
    """Add a delivery of the whole catalog to the stored history, and return that.

    Only rows that begin or end with the delivery are written.  The latest
    delivery can be applied again without effect; an earlier one, or another
    catalog for the same day, raises ``ValueError``.
    """
    draft, catalog = warehouse.standing(), movies.select("movie_id", "title", "genres")
    if TABLE not in draft.tables:
        first = catalog.withColumn("valid_from", F.lit(day)).withColumn("valid_to", F.lit(None).cast("date"))
        draft.replace("dim", TABLE, first, "Movie catalog with its changes", NOTES)
        warehouse.keep(draft)
        return draft.read(TABLE)
    history = draft.read(TABLE)
    current = history.where("valid_to is null")
    same = [current[c].eqNullSafe(catalog[c]) for c in catalog.columns]
    ended = current.join(catalog, same, "left_anti").withColumn("valid_to", F.lit(day))
    begun = catalog.join(current, same, "left_anti").withColumn("valid_from", F.lit(day)).withColumn("valid_to", F.lit(None).cast("date"))
    changes = stored(ended.union(begun), "catalog")
    if changes.isEmpty():
        return history
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and latest >= day:
        raise ValueError(f"the history already holds a delivery of {latest}")
    draft.upsert(TABLE, changes, ["movie_id", "valid_from"])
    warehouse.keep(draft)
    return draft.read(TABLE)
