"""Empty inputs, NULL-keyed rows and the command line."""

import tempfile

from reelhouse import jobs
from reelhouse.__main__ import main
from reelhouse.plans import dimensions, profiles, quality, reports, summaries
from reelhouse.sources.inputs import INPUT_SCHEMAS


def test_empty_inputs_give_empty_layers(spark):
    ratings = spark.createDataFrame([], INPUT_SCHEMAS["ratings"])
    tags = spark.createDataFrame([], INPUT_SCHEMAS["tags"])
    movies = spark.createDataFrame([], INPUT_SCHEMAS["movies"])
    my = summaries.movie_year_summary(ratings, tags)
    uy = summaries.user_year_summary(ratings, tags)
    assert my.count() == uy.count() == 0
    assert profiles.year_profile(my, uy).count() == 0
    assert reports.report_top_users(profiles.user_profile(uy)).count() == 0
    assert profiles.genre_profile(my, dimensions.movie_genre_bridge(movies)).count() == 0
    checks = quality.activity_reconciliation(
        ratings, tags, my, uy, profiles.user_profile(uy),
        profiles.movie_profile(my, summaries.movie_rating_dist(ratings), summaries.movie_tag_dist(tags)),
        profiles.year_profile(my, uy),
    ).collect()
    by_check = {r.check: r for r in checks}
    assert by_check["ratings_in_movie_years"].ok and by_check["ratings_in_movie_years"].expected == 0
    assert by_check["last_cumsum_ratings"].ok and by_check["last_cumsum_ratings"].actual == 0


def test_null_keys_stay_separate_groups(spark):
    # Made-up rows: a rating and a tag with NULL movie in the same year, and
    # a NULL-time rating; NULL keys never match, so each side keeps its row.
    ratings = spark.createDataFrame(
        [(1, None, 4.0, 1262304000, None), (2, 5, None, None, None)], INPUT_SCHEMAS["ratings"]
    )
    tags = spark.createDataFrame([(1, None, "x", 1262304000, None)], INPUT_SCHEMAS["tags"])
    rows = sorted(
        (r.year or 0, r.movie_id or 0, r.ratings_cnt, r.avg_ratings, r.tags_cnt)
        for r in summaries.movie_year_summary(ratings, tags).collect()
    )
    assert rows == [(0, 5, 1, 0.0, 0), (2010, 0, 0, 0.0, 1), (2010, 0, 1, 4.0, 0)]


def test_command_line_query(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="run-") + "/top"
    main(["query", "report_top_users", "--inputs", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == jobs.report_top_users(spark, f"{data_root}/sf0.001").count()
