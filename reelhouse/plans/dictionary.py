"""Data dictionary of a stored warehouse, read from the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.plans.refresh import TABLES
from reelhouse.sources.raw import RAW_LAYOUTS, register_raw
from reelhouse.sources.warehouse import Warehouse

SCHEMA = "table string, position int, column string, type string, table_comment string, column_comment string"


def warehouse_dictionary(warehouse: Warehouse) -> DataFrame:
    """One row per column of each table of a refreshed warehouse and of its
    raw tables (registered if missing), as the catalog describes them."""
    spark = warehouse.spark
    register_raw(warehouse, *RAW_LAYOUTS)
    named = [(table, layer, table) for layer, table in TABLES] + [(f"raw_{name}", "ods", name) for name in RAW_LAYOUTS]
    rows = []
    for label, layer, table in named:
        ident = f"{warehouse.database(layer)}.{table}"
        about = spark.catalog.getTable(ident).description
        for position, column in enumerate(spark.catalog.listColumns(ident), 1):
            rows.append((label, position, column.name, column.dataType, about, column.description))
    return spark.createDataFrame(rows, SCHEMA)
