"""Stored warehouse layers, published as versions.

Every table is one or a few Parquet folders that are written once.  Which
folders make up which table is kept in a log below the warehouse's root, and
only an entry in that log makes new folders visible: all tables of a refresh
change together, and a stop at any moment leaves the old or the new ones.

A version holds the tables that a refresh builds; readers get the served one
unless they ask for another.  Standing tables, such as raw deliveries, belong
to no version: they stay as they are when another version is served.

In the session catalog each layer is a database ``<name>_<layer>`` with a view
for each table.  Views are moved one by one after a version is published, so
sessions that combine several tables should read them through ``version``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import folders_in, path_exists

LAYERS = {
    "ods": "raw deliveries as text, appended as they arrive",
    "dim": "movie dimension and movie-to-genre bridge",
    "dwd": "typed rating and tag facts",
    "dws": "per entity and year summaries and distributions",
    "dwt": "all-time profiles per user, movie, genre and year",
    "ads": "reports for the dashboard and the serving database",
}
#: The number under which standing tables are logged.
STANDING = 0
LOG_SCHEMA = (
    "entry long, version int, serves boolean, table string, layer string, parts array<string>, keys array<string>, "
    "comment string, notes map<string,string>"
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


@dataclass(frozen=True)
class Stored:
    """A table's folders and comments.

    With ``keys``, the second folder holds what replaces the rows of the first
    that have the same keys.  Tables without a comment are not shown in the
    catalog.
    """

    layer: str
    parts: Sequence[str]
    keys: Sequence[str] = ()
    comment: str = ""
    notes: Mapping[str, str] = field(default_factory=dict)

    def select(self) -> str:
        """SQL for the table's rows."""
        sources = [f"SELECT * FROM parquet.{_name(part)}" for part in self.parts]
        if self.keys and len(self.parts) > 1:
            same = " AND ".join(f"old.{_name(k)} <=> new.{_name(k)}" for k in self.keys)
            sources[0] = f"SELECT old.* FROM parquet.{_name(self.parts[0])} old LEFT ANTI JOIN parquet.{_name(self.parts[1])} new ON {same}"
        return " UNION ALL ".join(sources)


class Version:
    """The tables of one version, fixed when it is looked up."""

    def __init__(self, warehouse: Warehouse, number: int, tables: Mapping[str, Stored]):
        self.warehouse, self.number, self.tables = warehouse, number, dict(tables)
        self._read: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        select = self.tables[table].select()
        if select not in self._read:
            self._read[select] = self.warehouse.spark.sql(select)
        return self._read[select]


class Draft(Version):
    """Tables that are being written; nobody sees them before ``Warehouse.publish`` or ``keep``."""

    def write(self, layer: str, table: str, rows: DataFrame) -> str:
        """A new folder with ``rows``."""
        path = f"{self.warehouse.location(layer, table)}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self.warehouse.written.add(path)
        return path

    def replace(self, layer: str, table: str, rows: DataFrame, comment: str = "", notes: Mapping[str, str] | None = None) -> DataFrame:
        """A table in full, with a comment and notes on its columns; returns it read back."""
        self.tables[table] = Stored(layer, [self.write(layer, table, rows)], (), comment, notes or {})
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """More rows of a table, whose stored ones stay untouched; returns the new rows read back."""
        old = self.tables[table]
        part = self.write(old.layer, table, rows)
        self.tables[table] = replace(old, parts=[*old.parts, part])
        return self.warehouse.spark.read.parquet(part)

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``rows`` in place of all rows with the same keys, NULL being equal to NULL; returns them read back.

        Stored rows stay where they are; only those replaced since the table
        was last written in full are kept apart, and merged with ``rows``.
        """
        old = self.tables[table]
        part = self.write(old.layer, table, rows)
        new = self.warehouse.spark.read.parquet(part)
        if len(old.parts) > 1:
            part = self.write(old.layer, table, self.warehouse.spark.sql(Stored(old.layer, [old.parts[1], part], keys).select()))
        self.tables[table] = replace(old, parts=[old.parts[0], part], keys=keys)
        return new


class Warehouse:
    """A warehouse rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, name: str = "reelhouse"):
        if not name.replace("_", "").isalnum():
            raise ValueError(f"warehouse name must be alphanumeric: {name!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.written: set[str] = set()

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def location(self, layer: str, table: str) -> str:
        """The folder that holds all folders of a table."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def _state(self) -> tuple[dict[int, Version], int]:
        """All versions with the standing tables, and the served number.  The log has a few dozen rows for each version."""
        path, served = f"{self.root}/versions", STANDING
        found = {STANDING: Version(self, STANDING, {})}
        if path_exists(self.spark, path):
            for row in sorted(self.spark.read.schema(LOG_SCHEMA).parquet(path).collect(), key=lambda row: row["entry"]):
                if row["serves"]:
                    served = row["version"]
                if row["table"] is not None:
                    stored = Stored(*[row[name] for name in ("layer", "parts", "keys", "comment", "notes")])
                    found.setdefault(row["version"], Version(self, row["version"], {})).tables[row["table"]] = stored
        for version in found.values():
            version.tables = {name: t for name, t in version.tables.items() if t.parts}
        return {number: version for number, version in found.items() if version.tables or number == STANDING}, served

    def _enter(self, tables: Mapping[int, Mapping[str, Stored]], serves: int | None = None) -> None:
        """One log entry, in a single file, so that readers see all of it or nothing."""
        rows = [(n, n == serves, name, t.layer, list(t.parts), list(t.keys), t.comment, dict(t.notes)) for n, found in tables.items() for name, t in found.items()]
        if serves is not None and not rows:
            rows = [(serves, True, *[None] * 6)]
        # Entries are ordered by the time of the driver that writes them; a warehouse has one writer at a time.
        made = self.spark.createDataFrame([(time.time_ns(), *row) for row in rows], LOG_SCHEMA)
        made.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def versions(self) -> dict[int, Version]:
        """Every version by its number, from 1."""
        return {number: version for number, version in self._state()[0].items() if number != STANDING}

    def served(self) -> int:
        """The number of the version that readers get who name none; 0 if nothing is published yet."""
        return self._state()[1]

    def version(self, number: int | None = None) -> Version:
        """One version, by default the served one."""
        found, served = self._state()
        number = served if number is None else number
        if number not in found:
            raise ValueError(f"there is no version {number}")
        return found[number]

    def publish(self, draft: Draft) -> Version:
        """Make a draft the next version, and serve it."""
        number = max(self._state()[0]) + 1
        self._enter({number: draft.tables}, serves=number)
        self._show(draft.tables)
        return Version(self, number, draft.tables)

    def serve(self, number: int) -> None:
        """Serve another version, older or newer; nothing is deleted."""
        wanted = self.version(number)
        self._enter({}, serves=number)
        self._show(wanted.tables)

    def forget(self, number: int) -> None:
        """Give up a version that is not served.  Its folders stay until their owner removes what ``unused`` lists."""
        if number == self.served():
            raise ValueError(f"version {number} is served")
        self._enter({number: {name: replace(t, parts=[]) for name, t in self.version(number).tables.items()}})

    def unused(self) -> list[str]:
        """Folders of tables that no version holds: replaced or forgotten ones, and those of stopped runs."""
        used = {part for version in self._state()[0].values() for t in version.tables.values() for part in t.parts}
        tables = [table for layer in LAYERS for table in folders_in(self.spark, f"{self.root}/{layer}")]
        return [part for table in tables for part in folders_in(self.spark, table) if part not in used]

    def rewrite(self, tables: Mapping[int, Mapping[str, Stored]]) -> None:
        """Put other folders behind tables of any versions, all at once; standing tables have the number 0."""
        self._enter(tables)
        found, served = self._state()
        self._show({**found[STANDING].tables, **found[served].tables})

    def standing(self) -> Draft:
        """The tables that belong to no version, to be changed and kept with ``keep``."""
        return Draft(self, STANDING, self._state()[0][STANDING].tables)

    def keep(self, draft: Draft) -> None:
        """Log the standing tables that a draft holds."""
        self._enter({STANDING: draft.tables})
        self._show(draft.tables)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to the last folder of a standing table."""
        part = self.standing().tables[table].parts[-1]
        rows.write.mode("append").parquet(part)
        self.spark.catalog.refreshByPath(part)

    def read(self, layer: str, table: str) -> DataFrame:
        """A table of the served version, or else a standing one."""
        found, served = self._state()
        for version in (found[served], found[STANDING]):
            if table in version.tables and version.tables[table].layer == layer:
                return version.read(table)
        raise ValueError(f"there is no table {table!r} in layer {layer!r}")

    def _show(self, tables: Mapping[str, Stored]) -> None:
        """Point the catalog's views at tables that have comments."""
        shown = {name: t for name, t in tables.items() if t.comment}
        for layer in {t.layer for t in shown.values()}:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(self.database(layer))} COMMENT {_quote(LAYERS[layer])}")
        for name, table in shown.items():
            columns = ", ".join(f"{_name(column)} COMMENT {_quote(note)}" for column, note in table.notes.items())
            view = f"{_name(self.database(table.layer))}.{_name(name)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT {_quote(table.comment)} AS {table.select()}")
