"""Stored quarantine tables, the delivery log and the data dictionary, on rows made up here."""

import datetime as dt
import tempfile

from reelhouse.plans import quality
from reelhouse.plans.dictionary import warehouse_dictionary
from reelhouse.plans.refresh import refresh_warehouse
from reelhouse.sources.inputs import INPUT_SCHEMAS
from reelhouse.sources.warehouse import Warehouse

DAY1, DAY2 = dt.datetime(2020, 1, 1, 5), dt.datetime(2020, 1, 4, 5)
RATINGS = [
    (1, 10, 4.0, 100, DAY1),
    (1, 10, 4.0, 100, DAY2),
    (1, 10, 4.25, 100, DAY1),
    (None, 10, 4.25, 100, DAY1),
    (None, 10, 4.25, 100, DAY1),
    (2, 10, 5.0, 1893456000, DAY2),
]
TAGS = [(1, 10, " \t", 100, DAY2), (1, 10, "fun", None, DAY2), (1, 10, "fun", 100, DAY2)]


def test_clean_and_quarantined_rows_are_stored(spark):
    ratings = spark.createDataFrame(RATINGS, INPUT_SCHEMAS["ratings"])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-"), name="quarantine_test")
    bad = quality.store_split(warehouse, "ratings", *quality.split_ratings(ratings))
    assert sorted((r.user_id or 0, r.reason) for r in bad.collect()) == [(0, "null_user"), (0, "null_user"), (1, "bad_rating"), (2, "time_after_load")]
    both = warehouse.read("dwd", "clean_ratings").union(bad.drop("reason"))
    assert both.exceptAll(ratings).isEmpty() and ratings.exceptAll(both).isEmpty()


def test_delivery_log(spark):
    ratings, tags = spark.createDataFrame(RATINGS, INPUT_SCHEMAS["ratings"]), spark.createDataFrame(TAGS, INPUT_SCHEMAS["tags"])
    rows = sorted(tuple(r) for r in quality.delivery_log(ratings, tags).collect())
    assert rows == [(DAY1.date(), 4, 0, 3, 0, 1, 0, None), (DAY2.date(), 2, 3, 1, 2, 1, 0, 3)]


def test_dictionary_describes_every_column(spark):
    inputs = {name: spark.createDataFrame([], schema) for name, schema in INPUT_SCHEMAS.items()}
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-"), name="dictionary_test")
    refresh_warehouse(inputs, warehouse)
    rows = warehouse_dictionary(warehouse).collect()
    assert len({r.table for r in rows}) == 22
    letters = lambda text: "".join(c for c in text.lower() if c.isalnum())
    for r in rows:
        assert r.table_comment and letters(r.table_comment) != letters(r.table)
        assert r.column_comment and letters(r.column_comment) != letters(r.column)
    assert [(r.position, r.column, r.type) for r in rows if r.table == "raw_links"] == [(1, "movieId", "string"), (2, "imdbId", "string"), (3, "tmdbId", "string")]
