"""Full warehouse refresh: every layer rebuilt from the four inputs.

Tables are built in dependency order, stored, and read back for the layers
above them.  Reading back cuts the lineage and lets one stored summary feed
several profiles without recomputation.  Only when all tables are complete and
reconcile do they become the next version of the warehouse, so a run that is
stopped or fails changes nothing that readers see.

The sums behind the summaries are stored too.  They let a later delivery be
added without reading the history again (``reelhouse.plans.deliveries``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import load_day
from reelhouse.operators.matching import row_changes
from reelhouse.plans import comments, dimensions, facts, profiles, quality, reports, summaries
from reelhouse.session import use_utc
from reelhouse.sources.warehouse import Draft, Version, Warehouse

# Stored tables in build order: (layer, table).
TABLES = (
    ("dwd", "typed_ratings"),
    ("dwd", "typed_tags"),
    ("dim", "movie_dimension"),
    ("dim", "movie_genre_bridge"),
    ("dws", "movie_year_summary"),
    ("dws", "user_year_summary"),
    ("dws", "movie_rating_dist"),
    ("dws", "movie_tag_dist"),
    ("dwt", "user_profile"),
    ("dwt", "movie_profile"),
    ("dwt", "genre_profile"),
    ("dwt", "year_profile"),
    ("ads", "report_year_ratings"),
    ("ads", "report_genre_counts"),
    ("ads", "report_top_movies"),
    ("ads", "report_year_users"),
    ("ads", "report_year_user_status"),
    ("ads", "report_top_users"),
)


#: What the summaries are made of, in rows that can be added up over deliveries, with the id that each is about.
SUMS = {"movie_rating_cells": "movie_id", "movie_tag_cells": "movie_id", "user_rating_sums": "user_id", "user_tag_sums": "user_id"}


#: Tables that are written at the same time.
AT_ONCE = 4


class RefreshFailed(RuntimeError):
    """Raised when the stored layers do not reconcile; the refresh is not published then."""


def sum_builders(ratings: DataFrame, tags: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to build each of ``SUMS`` from the typed facts of any deliveries."""
    return {
        "movie_rating_cells": lambda: summaries.rating_cells(ratings),
        "movie_tag_cells": lambda: summaries.tag_cells(tags),
        "user_rating_sums": lambda: summaries.rating_year_partials(ratings, "user_id"),
        "user_tag_sums": lambda: summaries.tag_year_partials(tags, "user_id"),
    }


def layer_builders(t: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How to build each table above the facts from the tables and sums before it, which the caller adds to ``t``."""
    movie_layer = lambda place: summaries.movie_layers_of_cells(t["movie_rating_cells"], t["movie_tag_cells"])[place]
    return {
        "movie_year_summary": lambda: movie_layer(0),
        "user_year_summary": lambda: summaries.user_years_of_sums(t["user_rating_sums"], t["user_tag_sums"]),
        "movie_rating_dist": lambda: movie_layer(1),
        "movie_tag_dist": lambda: movie_layer(2),
        "user_profile": lambda: profiles.user_profile(t["user_year_summary"]),
        "movie_profile": lambda: profiles.movie_profile(
            t["movie_year_summary"], t["movie_rating_dist"], t["movie_tag_dist"]
        ),
        "genre_profile": lambda: profiles.genre_profile(t["movie_year_summary"], t["movie_genre_bridge"]),
        "year_profile": lambda: profiles.year_profile(t["movie_year_summary"], t["user_year_summary"]),
        "report_year_ratings": lambda: reports.report_year_ratings(t["year_profile"]),
        "report_genre_counts": lambda: reports.report_genre_counts(t["genre_profile"]),
        "report_top_movies": lambda: reports.report_top_movies(t["movie_profile"], t["movie_dimension"]),
        "report_year_users": lambda: reports.report_year_users(t["year_profile"]),
        "report_year_user_status": lambda: reports.report_year_user_status(t["year_profile"]),
        "report_top_users": lambda: reports.report_top_users(t["user_profile"]),
    }


def store_layer(draft: Draft, layer: str, table: str, built: DataFrame) -> DataFrame:
    """Store one of ``TABLES`` in full, with its comments; returns it read back."""
    return draft.replace(layer, table, built, comments.TABLES[table], {name: comments.column_comment(name) for name in built.columns})


def side_by_side(store: Callable[[str], DataFrame], names: Iterable[str]) -> dict[str, DataFrame]:
    """``store`` of each name.  Tables of one layer do not need each other, so small jobs need not wait in line."""
    names = list(names)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(names, pool.map(store, names)))


def store_layers(draft: Draft, base: Mapping[str, DataFrame], known: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Store the sums and all tables above the facts and dimensions in ``base``; returns all of them.

    Those in ``known`` are stored as they are given there, not computed.
    """
    tables, known = dict(base), known or {}
    rows = lambda build, name: known[name] if name in known else build[name]()
    sums = sum_builders(tables["typed_ratings"], tables["typed_tags"])
    tables |= side_by_side(lambda name: draft.replace("dws", name, rows(sums, name)), sums)
    build = layer_builders(tables)
    for layer in ("dws", "dwt", "ads"):
        tables |= side_by_side(lambda name: store_layer(draft, layer, name, rows(build, name)), [name for l, name in TABLES if l == layer])
    return tables


def reconcile(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Store the checks of a draft's counts; raises ``RefreshFailed`` if layers differ."""
    names = ("typed_ratings", "typed_tags", "movie_year_summary", "user_year_summary", "user_profile", "movie_profile", "year_profile")
    checks = draft.replace("ads", "refresh_checks", quality.activity_reconciliation(*[tables[name] for name in names]))
    failed = [row["check"] for row in checks.where("not ok").collect()]
    if failed:
        raise RefreshFailed("layers do not reconcile: " + ", ".join(failed))


def refresh_warehouse(inputs: Mapping[str, DataFrame], warehouse: Warehouse, known: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild every layer, publish them as the next version and return (table, row_count) per table.

    ``known`` may hold load days, sums and tables above the facts that the
    caller has for these inputs already, so that they need not be computed.
    """
    use_utc(warehouse.spark)
    known = known or {}
    draft = Draft(warehouse, 0, {})
    base = {
        "typed_ratings": facts.typed_ratings(inputs["ratings"]),
        "typed_tags": facts.typed_tags(inputs["tags"]),
        "movie_dimension": dimensions.movie_dimension(inputs["movies"], inputs["links"]),
        "movie_genre_bridge": dimensions.movie_genre_bridge(inputs["movies"]),
    }
    layers = {table: layer for layer, table in TABLES}
    stored = side_by_side(lambda table: store_layer(draft, layers[table], table, base[table]), base)
    draft.replace("ods", "deliveries", known["deliveries"] if "deliveries" in known else delivered_days(inputs["ratings"], inputs["tags"]))
    stored = store_layers(draft, stored, known)
    reconcile(draft, stored)
    warehouse.publish(draft)
    return reduce(DataFrame.union, [stored[table].agg(F.lit(table).alias("table"), F.count("*").alias("row_count")) for _, table in TABLES])


def version_changes(before: Version, after: Version) -> DataFrame:
    """``row_changes`` of every one of ``TABLES`` between two versions."""
    return reduce(DataFrame.union, [row_changes(table, before.read(table), after.read(table)) for _, table in TABLES])


def delivered_days(*feeds: DataFrame) -> DataFrame:
    """(delivery, rows) for each UTC load day; empty if the rows do not say when they were loaded."""
    days = [feed.select(load_day("loaded_at").alias("delivery")) for feed in feeds if "loaded_at" in feed.columns]
    if not days:
        return feeds[0].sparkSession.createDataFrame([], "delivery date, rows long")
    return reduce(DataFrame.unionByName, days).groupBy("delivery").agg(F.count("*").alias("rows"))
