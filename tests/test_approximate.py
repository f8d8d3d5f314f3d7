"""The approximate figures stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.times import epoch_year


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_per_year_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    est = jobs.approx_users_per_year(spark, sf001)
    ratings = jobs.typed_ratings(spark, sf001).select("user_id", epoch_year("rating_time").alias("year"), F.lit(1).alias("r"))
    tags = jobs.typed_tags(spark, sf001).select("user_id", epoch_year("tag_time").alias("year"), F.lit(0).alias("r"))
    exact = (
        ratings.unionByName(tags).where("user_id IS NOT NULL AND year IS NOT NULL").groupBy("year")
        .agg(F.count_distinct(F.when(F.col("r") == 1, F.col("user_id"))).alias("raters"),
             F.count_distinct(F.when(F.col("r") == 0, F.col("user_id"))).alias("taggers"),
             F.count_distinct("user_id").alias("users"))
    )
    rows = est.join(exact, "year").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        for e, x in ((r.raters_est, r.raters), (r.taggers_est, r.taggers), (r.users_est, r.users)):
            assert abs(e - x) <= 0.05 * x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_raters_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    est = jobs.approx_movie_raters(spark, sf001)
    exact = (
        jobs.typed_ratings(spark, sf001).where("movie_id IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters"), F.count(F.lit(1)).alias("n"))
    )
    rows = est.join(exact, "movie_id", "full").collect()
    assert rows
    assert all(r.ratings_cnt == r.n for r in rows)
    assert all(abs(r.raters_est - r.raters) <= 0.05 * r.raters for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_error(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    est = jobs.approx_movie_rating_quantiles(spark, sf001)
    ratings = jobs.typed_ratings(spark, sf001).where("movie_id IS NOT NULL AND rating IS NOT NULL")
    checked = ratings.join(est, "movie_id").groupBy("movie_id", "ratings_cnt").agg(
        F.count_if(F.col("rating") <= F.col("median_est")).alias("le50"),
        F.count_if(F.col("rating") < F.col("median_est")).alias("lt50"),
        F.count_if(F.col("rating") <= F.col("p90_est")).alias("le90"),
        F.count_if(F.col("rating") < F.col("p90_est")).alias("lt90"),
        F.count_if(F.col("rating") == F.col("median_est")).alias("eq50"),
        F.count_if(F.col("rating") == F.col("p90_est")).alias("eq90"),
    )
    for r in checked.collect():
        n = r.ratings_cnt
        assert r.eq50 > 0 and r.eq90 > 0
        assert r.le50 >= (0.5 - 0.01) * n and r.lt50 <= (0.5 + 0.01) * n
        assert r.le90 >= (0.9 - 0.01) * n and r.lt90 <= (0.9 + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_tags_counts_and_membership(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    est = {r.tag: r.uses_est for r in jobs.approx_top_tags(spark, sf001).collect()}
    usage = {r.tag: r.uses for r in jobs.tag_usage(spark, sf001).collect()}
    n = sum(usage.values())
    assert len(est) == min(100, len(usage))
    for tag, uses in est.items():
        assert abs(uses - usage[tag]) <= 0.001 * n
    hundredth = sorted(usage.values(), reverse=True)[min(100, len(usage)) - 1]
    assert all(tag in est for tag, uses in usage.items() if uses > hundredth + 0.002 * n)


@pytest.mark.parametrize("years", [(2013, 2022), (2001, 2001)])
def test_genre_audiences_within_two_percent(spark, sf001, years):
    rated = jobs.Layers(spark, sf001).ratings.where(f"user_id is not null and year(timestamp_seconds(rating_time)) between {years[0]} and {years[1]}")
    exact = {}
    for row in rated.join(jobs.movie_genre_bridge(spark, sf001), "movie_id").select("genre", "user_id").distinct().collect():
        exact.setdefault(row.genre, set()).add(row.user_id)
    found = {(r.genre_a, r.genre_b): r for r in jobs.genre_audience_overlap(spark, sf001, *years).collect()}
    assert set(found) == {(a, b) for a in exact for b in exact if a < b}
    for (a, b), r in found.items():
        assert abs(r.audience_a_est - len(exact[a])) <= 0.02 * len(exact[a]) and abs(r.audience_b_est - len(exact[b])) <= 0.02 * len(exact[b])
        assert abs(r.shared_est - len(exact[a] & exact[b])) <= 0.02 * len(exact[a] | exact[b])
