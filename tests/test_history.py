"""The catalog's history gives back every delivery; the movies are made up here."""

import datetime as dt

import pytest

from reelhouse import jobs
from reelhouse.plans.history import apply_catalog, catalog_as_of


def test_every_delivery_can_be_read_back(spark):
    days = [dt.date(2020, month, 1) for month in (1, 2, 3, 4)]
    catalogs = [[(1, "A", None), (2, "B", "War")], [(1, "A", None), (3, "C", "War")], [(1, "A", "War"), (2, "B", "War")], [(1, "A", None)]]
    warehouse = jobs.new_warehouse(spark)
    tables = [spark.createDataFrame(rows, "movie_id long, title string, genres string") for rows in catalogs]
    for day, table in zip(days, tables):
        apply_catalog(warehouse, table, day)
        history = apply_catalog(warehouse, table, day)
    for day, rows in zip(days, catalogs):
        assert sorted(map(tuple, catalog_as_of(history, day + dt.timedelta(days=9)).collect())) == rows
    assert catalog_as_of(history, dt.date(2019, 1, 1)).isEmpty() and history.count() == 6
    with pytest.raises(ValueError):
        apply_catalog(warehouse, tables[0], days[1])
