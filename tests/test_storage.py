"""Raw CSV loads, stored refreshes, incremental stores and streams on small
made-up inputs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import summaries
from reelhouse.plans.analysis import latest_user_ratings
from reelhouse.plans.incremental import DeliveryChanged, MovieYearStore, UserProfileStore, keep_latest_ratings
from reelhouse.plans.profiles import user_profile
from reelhouse.plans.refresh import refresh_warehouse
from reelhouse.sources.inputs import INPUT_SCHEMAS
from reelhouse.sources.raw import has_broken_lines, load_raw, read_delivery
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming import aggregates, ingest


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_raw_tags_keep_quotes_commas_and_text(spark):
    root = _scratch()
    # Made-up delivery: quoted commas, doubled quotes, an empty field and odd spacing.
    path = _write(
        f"{root}/tags.csv",
        'userId,movieId,tag,timestamp\n'
        '"1","2","dark, witty","10"\n'
        '"1","2","say ""hi"", ok","11"\n'
        '"3","","  spaced\ttab ","12"\n'
        '"4","5","","13"\n'
        '"4","5","Ünïcødé 猫","14"\n',
    )
    rows = [tuple(r) for r in read_delivery(spark, path, "tags").collect()]
    assert rows == [
        ("1", "2", "dark, witty", "10"),
        ("1", "2", 'say "hi", ok', "11"),
        ("3", None, "  spaced\ttab ", "12"),
        ("4", "5", None, "13"),
        ("4", "5", "Ünïcødé 猫", "14"),
    ]


def test_only_files_with_broken_lines_are_read_whole(spark):
    root = _scratch()
    plain = _write(f"{root}/plain.csv", 'userId,movieId,tag,timestamp\n1,2,"a ""b"", c",3\n')
    broken = _write(f"{root}/broken.csv", 'userId,movieId,tag,timestamp\n1,2,"two\nlines",3\n')
    slashes = _write(f"{root}/slashes.csv", 'userId,movieId,tag,timestamp\n1,2,"a \\"b",3\n')
    assert [has_broken_lines(spark, path) for path in (plain, broken, slashes)] == [False, True, True]
    assert not has_broken_lines(spark, slashes, escape="\\")


def test_raw_backslash_escapes(spark):
    root = _scratch()
    path = _write(f"{root}/tags.csv", 'userId,movieId,tag,timestamp\n"1","2","say \\"hi\\", ok","3"\n')
    rows = [tuple(r) for r in read_delivery(spark, path, "tags", escape="\\").collect()]
    assert rows == [("1", "2", 'say "hi", ok', "3")]


def test_raw_loads_append_and_register(spark):
    root = _scratch()
    path = _write(f"{root}/links.csv", 'movieId,imdbId,tmdbId\n"1","0000101","11"\n"2","0000202",""\n')
    wh = Warehouse(spark, f"{root}/wh", name="rawtest")
    load_raw(wh, "links", path)
    raw = load_raw(wh, "links", path)
    assert raw.count() == 4
    assert sorted(tuple(r) for r in raw.distinct().collect()) == [("1", "0000101", "11"), ("2", "0000202", None)]
    assert spark.catalog.tableExists("rawtest_ods.links")
    comments = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE rawtest_ods.links").collect()}
    assert comments["imdbId"] == "IMDb id text"


def test_typed_facts_from_raw_text(spark):
    raw = spark.createDataFrame(
        [(" 7 ", "x", "\t4.5\n", "100"), ("8", "9", "bad", None)], "userId string, movieId string, rating string, times string"
    )
    rows = [tuple(r) for r in jobs.facts.typed_ratings(raw).collect()]
    assert rows == [(7, None, 4.5, 100), (8, 9, None, None)]


def test_refresh_twice_gives_identical_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wh = Warehouse(spark, f"{_scratch()}/wh", name="refreshtest")
    first = {r.table: r.row_count for r in jobs.warehouse_refresh(spark, folder, wh).collect()}
    snapshot = wh.read("dwt", "user_profile").collect()
    second = {r.table: r.row_count for r in jobs.warehouse_refresh(spark, folder, wh).collect()}
    assert first == second and len(first) == 18
    assert sorted(map(repr, snapshot)) == sorted(map(repr, wh.read("dwt", "user_profile").collect()))
    assert _same(wh.read("dwt", "user_profile"), jobs.user_profile(spark, folder))
    assert spark.catalog.tableExists("refreshtest_ads.report_top_users")


def _events(spark):
    day1, day2 = dt.datetime(2020, 1, 1, 5), dt.datetime(2020, 1, 2, 5)
    ratings = spark.createDataFrame(
        [
            (1, 10, 4.0, 1262304000, day1),
            (1, 10, 4.5, 1262304100, day2),
            (2, 10, 3.0, 1577836800, day1),
            (None, 11, 2.0, 1577836800, day2),
            (3, None, 5.0, None, day2),
            (2, 11, 1.0, 1262304000, day2),
        ],
        INPUT_SCHEMAS["ratings"],
    )
    tags = spark.createDataFrame(
        [(1, 10, "fun", 1262304000, day1), (4, 12, "odd", 1609459200, day2), (None, None, None, None, day2)],
        INPUT_SCHEMAS["tags"],
    )
    return ratings, tags


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_stores_match_full_rebuild(spark):
    ratings, tags = _events(spark)
    day = F.to_date("loaded_at")
    movies = MovieYearStore(spark, _scratch())
    users = UserProfileStore(spark, _scratch())
    for store in (movies, users):
        v1 = store.apply(ratings.where(day == "2020-01-01"), tags.where(day == "2020-01-01"))
        store.compact()
        v2 = store.apply(ratings, tags)
        assert (v1, v2) == (1, 2)
        assert store.apply(ratings, tags) == 2
    assert _same(movies.year_summary(), summaries.movie_year_summary(ratings, tags))
    assert _same(users.profiles(), user_profile(summaries.user_year_summary(ratings, tags)))


def test_profile_store_writes_only_touched_users(spark):
    ratings, tags = _events(spark)
    day = F.to_date("loaded_at")
    users = UserProfileStore(spark, _scratch())
    users.apply(ratings.where(day == "2020-01-02"), tags.where(day == "2020-01-02"))
    users.apply(ratings, tags)
    written = lambda v: {r.user_id for r in spark.read.parquet(f"{users.root}/profile/batch_id={v}").collect()}
    # The second delivery (2020-01-01) only has users 1 and 2; users 3, 4 and
    # the NULL user keep the rows written by the first one.
    assert written(1) == {1, 2, 3, 4, None}
    assert written(2) == {1, 2}
    assert _same(users.profiles(), user_profile(summaries.user_year_summary(ratings, tags)))


def test_stream_ingest_survives_restarts(spark):
    ratings, _ = _events(spark)
    root = _scratch()
    landing, table, ckpt = f"{root}/landing", f"{root}/fact", f"{root}/ckpt"
    out, ackpt = f"{root}/years", f"{root}/ackpt"
    for d in ("2020-01-01", "2020-01-02"):
        ratings.where(F.to_date("loaded_at") == d).write.mode("append").parquet(landing)
        for _ in range(2):
            ingest.ingest_deliveries(spark, landing, table, ckpt, "ratings")
            aggregates.run_aggregate_stream(spark, landing, out, ackpt, aggregates.year_rating_state)
    assert _same(ingest.read_fact(spark, table), ratings)
    before = aggregates.year_ratings_view(spark, out)
    assert aggregates.compact(spark, out, "year") is not None
    assert _same(aggregates.year_ratings_view(spark, out), before)
    years = {r.year: (r.ratings_cnt, r.rated_cnt, r.ratings_sum, r.avg_rating) for r in aggregates.year_ratings_view(spark, out).collect()}
    assert years == {2010: (3, 3, 9.5, 3.17), 2020: (2, 2, 5.0, 2.5), None: (1, 1, 5.0, 5.0)}


def test_export_rejects_unknown_names():
    from reelhouse.sources.jdbc import select_reports

    assert select_reports("all")[0] == "report_year_ratings"
    with pytest.raises(ValueError):
        select_reports(["report_top_users", "report_everything"])


def test_compacted_stream_keeps_updating(spark):
    ratings, _ = _events(spark)
    root = _scratch()
    landing, out, ckpt = f"{root}/landing", f"{root}/movies", f"{root}/ckpt"
    days = ("2020-01-01", "2020-01-02")
    ratings.where(F.to_date("loaded_at") == days[0]).write.mode("append").parquet(landing)
    aggregates.run_aggregate_stream(spark, landing, out, ckpt, aggregates.movie_rating_state)
    aggregates.compact(spark, out, "movie_id")
    ratings.where(F.to_date("loaded_at") == days[1]).write.mode("append").parquet(landing)
    aggregates.run_aggregate_stream(spark, landing, out, ckpt, aggregates.movie_rating_state)
    got = {r.movie_id: (r.ratings_cnt, r.rated_cnt, r.last_rating_time) for r in aggregates.movie_ratings_view(spark, out).collect()}
    assert got == {10: (3, 3, 1577836800), 11: (2, 2, 1577836800), None: (1, 1, None)}


def test_over_long_title_never_reaches_the_serving_table(spark, monkeypatch):
    from reelhouse.sources import jdbc

    loaded = []
    monkeypatch.setattr(jdbc, "jdbc_reload", lambda *args: loaded.append(args))
    report = spark.createDataFrame([("x" * 201, "Drama", "4.0(1)")], "title string, genres string, movie_ratings_dist string")
    with pytest.raises(jdbc.ExportFailed, match="longer than 200"):
        jdbc.export_reports(spark, {"report_top_movies": report}, "jdbc:none", {}, "report_top_movies")
    assert loaded == []


def test_rest_of_an_applied_day_is_refused(spark):
    ratings, tags = _events(spark)
    store = MovieYearStore(spark, _scratch())
    half = ratings.limit(1)
    store.apply(half, tags.where("false"))
    with pytest.raises(DeliveryChanged):
        store.apply(ratings, tags)
    assert store.apply(half, tags.where("false")) == 1


def test_refresh_of_empty_inputs_gives_commented_tables(spark):
    inputs = {name: spark.createDataFrame([], schema) for name, schema in INPUT_SCHEMAS.items()}
    warehouse = Warehouse(spark, _scratch(), name="empty_inputs")
    counts = {r.table: r.row_count for r in refresh_warehouse(inputs, warehouse).collect()}
    assert len(counts) == 18 and set(counts.values()) == {0}
    columns = spark.catalog.listColumns("empty_inputs_dws.movie_year_summary")
    assert {c.name: c.description for c in columns}["avg_ratings"] == "Mean rating"


def test_latest_ratings_are_upserted_by_pair(spark, data_root):
    ratings = jobs.Layers(spark, f"{data_root}/odd").raw("ratings")
    warehouse = Warehouse(spark, _scratch(), name="latest_test")
    # The earlier half of the load days comes first, then everything, twice.
    day = F.to_date("loaded_at")
    cut = ratings.select(day.alias("d")).agg(F.percentile_approx(F.datediff("d", F.lit("1970-01-01")), 0.5)).first()[0]
    early = ratings.where(F.datediff(day, F.lit("1970-01-01")) <= cut)
    assert _same(keep_latest_ratings(warehouse, early), latest_user_ratings(early))
    for _ in range(2):
        assert _same(keep_latest_ratings(warehouse, ratings), latest_user_ratings(ratings))


def test_raw_reads_crlf_and_short_rows(spark):
    root = _scratch()
    # Made-up delivery with Windows line ends, a byte-order mark and a short row.
    path = _write(f"{root}/ratings.csv", '﻿userId,movieId,rating,timestamp\r\n"1","2","4.5","10"\r\n"3","4"\r\n')
    rows = [tuple(r) for r in read_delivery(spark, path, "ratings").collect()]
    assert rows == [("1", "2", "4.5", "10"), ("3", "4", None, None)]
