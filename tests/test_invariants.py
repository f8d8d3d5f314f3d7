"""Layer invariants, determinism and plan shape on the sample tables."""

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import quality, summaries, training


def test_reconciliation_all_ok(spark, sf001):
    rows = jobs.activity_reconciliation(spark, sf001).collect()
    assert len(rows) == 8
    assert all(r.ok for r in rows), rows


def test_reconciliation_reads_each_layer_once(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    tables = (layers.ratings, layers.tags, layers.movie_years, layers.user_years, layers.user_info, layers.movie_info, layers.year_info)
    checks = quality.activity_reconciliation(*[spark.createDataFrame([], table.schema) for table in tables])
    assert checks._jdf.queryExecution().analyzed().collectLeaves().size() == len(tables)
    assert {(r.expected, r.actual, r.ok) for r in checks.collect()} == {(0, 0, True)}


def test_latest_year_counts_are_nested(spark, sf001):
    bad = jobs.user_profile(spark, sf001).where(
        (F.col("user_ratings_cnt_last1year") > F.col("user_ratings_cnt_last3year"))
        | (F.col("user_ratings_cnt_last3year") > F.col("user_ratings_cnt_all"))
        | (F.col("user_tags_cnt_last1year") > F.col("user_tags_cnt_last3year"))
        | (F.col("user_tags_cnt_last3year") > F.col("user_tags_cnt_all"))
    )
    assert bad.count() == 0


def test_first_and_last_seen_users_sum_to_users(spark, sf001):
    users = jobs.user_year_summary(spark, sf001).where("year IS NOT NULL").select("user_id").distinct().count()
    totals = jobs.year_profile(spark, sf001).agg(F.sum("first_use_users_cnt"), F.sum("recent_use_users_cnt")).first()
    assert totals[0] == totals[1] == users


def test_histogram_counts_sum_to_rated_rows(spark, sf001):
    dist = jobs.movie_rating_dist(spark, sf001).where("movie_id IS NOT NULL")
    items = dist.select("movie_id", F.explode(F.split("movie_ratings_dist", r" \| ")).alias("item")).where("item <> ''")
    per_movie = items.groupBy("movie_id").agg(
        F.sum(F.regexp_extract("item", r"\((\d+)\)$", 1).cast("long")).alias("n")
    )
    rated = jobs.typed_ratings(spark, sf001).where("rating IS NOT NULL AND movie_id IS NOT NULL").groupBy("movie_id").count()
    assert per_movie.join(rated, "movie_id", "full").where("n IS NULL OR count IS NULL OR n <> count").count() == 0


def test_quarantine_split_is_complete(spark, sf001):
    raw = jobs.Layers(spark, sf001).raw("ratings")
    clean, quarantined = quality.split_ratings(raw)
    assert clean.count() + quarantined.count() == raw.count()
    raw_tags = jobs.Layers(spark, sf001).raw("tags")
    clean_t, quarantined_t = quality.split_tags(raw_tags)
    assert clean_t.count() + quarantined_t.count() == raw_tags.count()


def test_summary_independent_of_partitioning(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    once = summaries.movie_year_summary(layers.ratings, layers.tags)
    shuffled = summaries.movie_year_summary(layers.ratings.repartition(7), layers.tags.repartition(3))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_latest_ratings_upsert_is_idempotent(spark, sf001):
    from reelhouse.plans.analysis import upsert_latest_ratings

    raw = jobs.Layers(spark, sf001).raw("ratings")
    current = jobs.latest_user_ratings(spark, sf001)
    replayed = upsert_latest_ratings(current, raw)
    assert current.exceptAll(replayed).count() == 0 and replayed.exceptAll(current).count() == 0


NO_PYTHON = [
    "movie_year_summary", "user_year_summary", "movie_profile", "genre_profile", "year_profile",
    "report_top_movies", "report_top_users", "movie_rating_median", "latest_user_ratings",
]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_plan_stays_in_the_jvm_without_products(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_year_window_runs_after_aggregation(spark, sf001):
    plan = jobs.year_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window")
    assert "Aggregate" in plan[window_at:]


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_scans_read_only_used_columns(spark, sf001):
    scans = _scans(jobs.movie_year_summary(spark, sf001))
    assert scans and all("loaded_at" not in s for s in scans)
    rating_scan = [s for s in scans if "rating_time" in s][0]
    assert "user_id" not in rating_scan


def test_filters_reach_the_scan(spark, sf001):
    scans = _scans(jobs.user_genre_affinity(spark, sf001))
    ratings_scan = [s for s in scans if "rating_time" in s][0]
    assert "IsNotNull(user_id)" in ratings_scan and "PushedFilters" in ratings_scan


def test_training_rows_are_joined_by_stretches_of_time(spark):
    """Joins by the time of each event would deal all events out once more for each side."""
    ratings = spark.createDataFrame([(1, 2, 4.0, 100)], "user_id long, movie_id long, rating double, rating_time long")
    tags = spark.createDataFrame([(1, 2, "noir", 50)], "user_id long, movie_id long, tag string, tag_time long")
    rows = training.rating_training_set(ratings, tags)
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "time#" in line]


def test_training_rows_share_scans(spark, odd):
    """One scan of the ratings finds the rated movies and one all else; the tags are read once.  The tables have rows without keys and repeated ones."""
    layers = jobs.Layers(spark, odd)
    rows = training.rating_training_set(quality.split_ratings(layers.raw("ratings"))[0], quality.split_tags(layers.raw("tags"))[0])
    events = {(r.user_id, r.movie_id, r.rating, r.rating_time) for r in quality.split_ratings(layers.raw("ratings"))[0].collect()}
    found = rows.collect()
    assert len(found) == len(events) and {tuple(r[:4]) for r in found} == events
    ran = rows._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    scans = [line for line in ran.splitlines() if "FileScan parquet" in line]
    assert [sum(time in line for line in scans) for time in ("rating_time", "tag_time")] == [2, 1]
