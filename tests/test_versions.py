"""Published versions, added deliveries, erased users and merged movies, each against a full refresh."""

import pytest

from reelhouse import jobs
from reelhouse.operators.matching import row_changes
from reelhouse.plans import deliveries, duplicates, erasure, summaries
from reelhouse.plans.deliveries import RefreshDiffers, apply_delivery, compare_with_refresh
from reelhouse.plans.incremental import DeliveryChanged, keep_latest_ratings
from reelhouse.plans.refresh import TABLES, refresh_warehouse, version_changes
from reelhouse.sources.inputs import read_inputs
from reelhouse.sources.warehouse import Draft


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return dict(read_inputs(spark, odd))


def loaded(inputs, condition):
    """The inputs with the events that were loaded when ``condition`` says."""
    return inputs | {feed: inputs[feed].where(condition) for feed in ("ratings", "tags")}


def events(inputs):
    return {feed: inputs[feed] for feed in ("ratings", "tags")}


def stopping(*_, **__):
    raise OSError("stopped")


def equal(one, other):
    return version_changes(one, other).where("new_rows > 0 or gone_rows > 0").isEmpty()


def test_deliveries_add_up_to_a_full_refresh(spark, inputs, monkeypatch):
    warehouse = jobs.new_warehouse(spark)
    refresh_warehouse(loaded(inputs, "loaded_at < '2015-01-01'"), warehouse)
    facts = warehouse.version().tables["typed_ratings"].parts
    apply_delivery(warehouse, **events(loaded(inputs, "loaded_at < '2021-01-01'")))
    with monkeypatch.context() as stop:
        stop.setattr(Draft, "upsert", stopping)
        with pytest.raises(OSError):
            apply_delivery(warehouse, **events(inputs))
    assert warehouse.served() == 2
    before = warehouse.version()
    report = {r.table: r for r in apply_delivery(warehouse, **events(inputs)).collect()}
    compare_with_refresh(warehouse, inputs)
    with monkeypatch.context() as other:
        other.setattr(deliveries, "refresh_warehouse", lambda *_: None)
        other.setattr(deliveries, "version_changes", lambda *_: spark.createDataFrame([("user_profile", 5, 1, 0)], "table string, row_count long, new_rows long, gone_rows long"))
        with pytest.raises(RefreshDiffers):
            compare_with_refresh(warehouse, inputs)
    now = warehouse.version()
    assert list(now.tables["typed_ratings"].parts[:1]) == list(facts) and now.number == 3
    for table in ("typed_tags", "movie_year_summary", "user_profile", "year_profile"):
        assert tuple(report[table]) == tuple(row_changes(table, before.read(table), now.read(table)).first())
    again = apply_delivery(warehouse, **events(inputs)).collect()
    assert {(r.new_rows, r.gone_rows) for r in again} == {(0, 0)} and warehouse.served() == 3
    with pytest.raises(DeliveryChanged):
        apply_delivery(warehouse, **events(loaded(inputs, "user_id is not null")))


def test_versions_change_together_and_erasure_reaches_all(spark, inputs, monkeypatch):
    busiest = inputs["ratings"].where("user_id is not null").groupBy("user_id").count().orderBy("count", ascending=False).first()[0]
    early = loaded(inputs, "loaded_at < '2020-01-01'")
    warehouse, other = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    refresh_warehouse(early, warehouse)
    reader, old = warehouse.version(), warehouse.read("dwt", "user_profile").count()
    keep_latest_ratings(warehouse, inputs["ratings"])
    with monkeypatch.context() as stop:
        stop.setattr(erasure, "store_layers", stopping)
        with pytest.raises(OSError):
            erasure.erase_users(warehouse, [busiest])
    # An erasure that was stopped has no part in what comes later.
    refresh_warehouse(inputs, warehouse)
    assert warehouse.served() == 2 and reader.read("user_profile").count() == old
    report = {r.table: r for r in erasure.erase_users(warehouse, [busiest, -5]).collect()}
    rows = inputs["ratings"].where(f"user_id = {busiest}").count()
    assert (report["typed_ratings"].new_rows, report["typed_ratings"].gone_rows) == (0, rows) and len(report) == len(TABLES)

    refresh_warehouse(loaded(early, f"user_id is null or user_id <> {busiest}"), other)
    assert equal(warehouse.version(1), other.version())
    for folder in {part for v in warehouse.versions().values() for t in v.tables.values() for part in t.parts} | set(warehouse.unused()):
        found = spark.read.parquet(folder)
        assert "user_id" not in found.columns or found.where(f"user_id = {busiest}").isEmpty()
    assert warehouse.read("dwd", "latest_ratings").where(f"user_id = {busiest}").isEmpty()
    assert {(r.new_rows, r.gone_rows) for r in erasure.erase_users(warehouse, [busiest]).collect()} == {(0, 0)}

    warehouse.serve(1)
    assert warehouse.read("dwt", "user_profile").count() == warehouse.version(1).read("user_profile").count()
    assert spark.table(f"{warehouse.database('dwt')}.user_profile").count() == warehouse.version(1).read("user_profile").count()
    warehouse.forget(2)
    assert list(warehouse.versions()) == [1]
    with pytest.raises(ValueError):
        warehouse.serve(2)


def test_duplicate_movies_are_merged(spark, inputs, monkeypatch):
    plain, merged, other = (jobs.new_warehouse(spark) for _ in range(3))
    summed = []
    with monkeypatch.context() as watch:
        for name in ("rating_cells", "tag_cells", "rating_year_partials", "tag_year_partials"):
            watch.setattr(summaries, name, lambda *of, name=name, sums=getattr(summaries, name): summed.append(name) or sums(*of))
        report = {r.table: r for r in duplicates.merge_in_warehouse(inputs, plain, merged).collect()}
    # Both warehouses need these sums, but the events are read for them only once.
    assert sorted(summed) == ["rating_cells", "rating_year_partials", "tag_cells", "tag_year_partials"]
    groups = dict(map(tuple, merged.read("dim", "film_movies").collect()))
    assert groups and report["typed_ratings"].row_count == inputs["ratings"].count()
    rows = {name: [r.asDict() for r in table.collect()] for name, table in inputs.items()}
    for name in ("ratings", "tags"):
        rows[name] = [r | {"movie_id": groups.get(r["movie_id"], r["movie_id"])} for r in rows[name]]
    for name in ("movies", "links"):
        rows[name] = [r for r in rows[name] if groups.get(r["movie_id"], r["movie_id"]) == r["movie_id"]]
    refresh_warehouse({name: spark.createDataFrame(found, inputs[name].schema) for name, found in rows.items()}, other)
    assert equal(merged.version(), other.version())


def test_row_changes(spark):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "x int")
    assert tuple(row_changes("t", rows(1, 1, None, 2), rows(1, None, None, 3)).first()) == ("t", 4, 2, 2)
    assert tuple(row_changes("t", rows(), rows()).first()) == ("t", 0, 0, 0)
