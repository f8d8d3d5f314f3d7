"""Removal of users from a stored warehouse, as if they had never rated or tagged.

All tables of all kept versions are first built anew without the users, in
folders of their own.  One log entry then puts them in place of the old ones.
A run stopped before that has changed nothing, and is simply repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.matching import row_changes
from reelhouse.plans.refresh import TABLES, reconcile, store_layers
from reelhouse.session import stored, use_utc
from reelhouse.sources.warehouse import STANDING, Draft, Stored, Version, Warehouse

FACTS = ("typed_ratings", "typed_tags")
CATALOG = ("movie_dimension", "movie_genre_bridge")
#: Names of the user in typed and in raw rows.
USER_COLUMNS = ("user_id", "userId")


def erase_users(warehouse: Warehouse, users: Sequence[int]) -> DataFrame:
    """Erase ``users`` from every version and every standing table; (table, row_count, new_rows, gone_rows) of the served one.

    ``new_rows`` are rows that a table holds now and did not before, and
    ``gone_rows`` the reverse; a changed row counts in both.  Rows without a
    user stay, and users without rows change nothing.  Raw deliveries,
    quarantine tables and current ratings lose the users' rows too.

    Folders that held the users' rows and were written through this
    ``Warehouse`` object are emptied.  ``Warehouse.unused`` lists those of
    earlier runs, which the owner of the storage removes to complete the
    erasure.  Stores outside the warehouse keep their rows.
    """
    spark = use_utc(warehouse.spark)
    before, now = warehouse.version(), {}
    cleaned: dict[str, str] = {}
    for number, version in {STANDING: warehouse.standing(), **warehouse.versions()}.items():
        draft = Draft(warehouse, number, version.tables)
        for name in FACTS if number != STANDING else version.tables:
            column = next((c for c in USER_COLUMNS if c in version.read(name).columns), None)
            if column:
                draft.tables[name] = _without(draft, name, version.tables[name], column, users, cleaned)
        if number != STANDING and draft.tables != version.tables:
            # Everything but the catalog and load days follows from the facts.
            base = {name: draft.read(name) for name in (*FACTS, *CATALOG)}
            reconcile(draft, store_layers(draft, base))
        now[number] = draft
    changes = [_changes(table, before, now[before.number]) for _, table in TABLES]
    report = stored(reduce(DataFrame.union, changes), "erasure")
    if cleaned:
        warehouse.rewrite({number: draft.tables for number, draft in now.items()})
        for path in warehouse.written.intersection(warehouse.unused()):
            spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    return report


def _without(draft: Draft, name: str, table: Stored, column: str, users: Sequence[int], cleaned: dict[str, str]) -> Stored:
    """The table without the users' rows.  Folders that hold none stay, and versions that share a folder share the new one."""
    parts = []
    for part in table.parts:
        rows = draft.warehouse.spark.read.parquet(part)
        if part not in cleaned and not rows.where(_is_one_of(column, users)).isEmpty():
            cleaned[part] = draft.write(table.layer, name, rows.where(~_is_one_of(column, users)))
        parts.append(cleaned.get(part, part))
    return Stored(table.layer, parts, table.keys, table.comment, table.notes)


def _changes(table: str, before: Version, after: Version) -> DataFrame:
    if table in FACTS:
        # Rows only go, so their number tells all.
        left, all_rows = after.read(table).count(), before.read(table).count()
        return before.warehouse.spark.createDataFrame([(table, left, 0, all_rows - left)], "table string, row_count long, new_rows long, gone_rows long")
    return row_changes(table, before.read(table), after.read(table))


def _is_one_of(column: str, users: Sequence[int]) -> Column:
    return F.coalesce(F.trim(F.col(column).cast("string")).try_cast("bigint").isin(list(users)), F.lit(False))
