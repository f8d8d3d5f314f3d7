"""A small hand-made warehouse whose results are worked out by hand.

The rows are made up for the test.  They cover two-stage means, tags
without ratings, activity on an unknown movie, a tag-only latest year, the
first and last second of a UTC year and a quoted tag with a comma.
"""

import datetime as dt

import pytest

from reelhouse.plans import dimensions, profiles, reports, summaries
from reelhouse.sources.inputs import INPUT_SCHEMAS

LOAD = dt.datetime(2020, 1, 1)

RATINGS = [
    (1, 1, 4.0, 1262304000),
    (2, 1, 4.0, 1262304001),
    (3, 1, 5.0, 1293839999),
    (4, 1, 0.5, 1325376000),
    (1, 2, 3.0, 1325376000),
    (1, 9, 2.0, 1420070400),
]
TAGS = [
    (2, 1, "cult", 1262304002),
    (1, 1, "funny", 1514764800),
    (5, 1, "funny", 1514764801),
    (5, 1, "dark, witty", 1514764802),
    (5, 3, "odd", 1514764803),
]
MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, "Beta, The (1999)", "Drama"),
    (3, 'The "Gamma", Again (2001)', "(no genres listed)"),
    (4, "Delta (2005)", "Horror"),
]
LINKS = [(1, "0000101", "11"), (2, "0000202", ""), (4, "0000404", "44")]


@pytest.fixture(scope="module")
def layers(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ratings = spark.createDataFrame([r + (LOAD,) for r in RATINGS], INPUT_SCHEMAS["ratings"])
    tags = spark.createDataFrame([t + (LOAD,) for t in TAGS], INPUT_SCHEMAS["tags"])
    movies = spark.createDataFrame(MOVIES, INPUT_SCHEMAS["movies"])
    links = spark.createDataFrame(LINKS, INPUT_SCHEMAS["links"])
    my = summaries.movie_year_summary(ratings, tags)
    uy = summaries.user_year_summary(ratings, tags)
    bridge = dimensions.movie_genre_bridge(movies)
    return {
        "dimension": dimensions.movie_dimension(movies, links),
        "user": profiles.user_profile(uy),
        "movie": profiles.movie_profile(my, summaries.movie_rating_dist(ratings), summaries.movie_tag_dist(tags)),
        "genre": profiles.genre_profile(my, bridge),
        "year": profiles.year_profile(my, uy),
    }


def test_user_profile(layers):
    got = {
        r.user_id: (r.user_years_n, r.user_avg_ratings, r.user_ratings_cnt_all, r.user_ratings_cnt_last1year,
                    r.user_ratings_cnt_last3year, r.user_tags_cnt_all, r.user_tags_cnt_last1year,
                    r.user_tags_cnt_last3year)
        for r in layers["user"].collect()
    }
    assert got == {
        1: (4, 3.0, 3, 0, 2, 1, 1, 1),
        2: (1, 4.0, 1, 1, 1, 1, 1, 1),
        3: (1, 5.0, 1, 1, 1, 0, 0, 0),
        4: (1, 0.5, 1, 1, 1, 0, 0, 0),
        5: (1, None, 0, 0, 0, 3, 3, 3),
    }
    user5 = layers["user"].where("user_id = 5").first()
    assert user5.user_min_rating_time == "-"
    assert user5.user_min_tag_time == "2018-01-01 00:00:01"


def test_movie_profile(layers):
    got = {
        r.movie_id: (r.movie_avg_ratings, r.movie_ratings_cnt, r.movie_ratings_dist, r.movie_tags_cnt, r.movie_tags_dist)
        for r in layers["movie"].collect()
    }
    assert got == {
        1: (3.37, 4, "0.5(1) | 4.0(2) | 5.0(1)", 4, "funny(2) | cult(1) | dark, witty(1)"),
        2: (3.0, 1, "3.0(1)", 0, "-"),
        3: (0.0, 0, "-", 1, "odd(1)"),
        9: (2.0, 1, "2.0(1)", 0, "-"),
    }


def test_genre_profile(layers):
    got = {
        r.genre: (r.genre_movies_cnt, r.genre_avg_ratings, r.genre_ratings_cnt, r.genre_tags_cnt)
        for r in layers["genre"].collect()
    }
    assert got == {
        "Comedy": (1, 3.37, 4, 4),
        "Drama": (2, 3.3, 5, 4),
        "(no genres listed)": (1, None, 0, 1),
        None: (1, 2.0, 1, 0),
    }


def test_year_profile(layers):
    got = {tuple(r)[0]: tuple(r)[1:] for r in layers["year"].collect()}
    assert got == {
        2010: (1, 3, 3, 4.33, 4.33, 1, 1, 1, 3, 3, 1.0, 1, 0.33, 3, 2),
        2012: (2, 2, 5, 1.75, 3.3, 0, 0, 1, 2, 2, 1.0, 0, 0.0, 1, 1),
        2015: (1, 1, 6, 2.0, 3.08, 0, 0, 1, 1, 1, 1.0, 0, 0.0, 0, 0),
        2018: (0, 0, 6, None, 3.08, 2, 4, 5, 2, 0, 0.0, 2, 1.0, 1, 2),
    }


def test_dimension_casts_leniently(layers):
    got = {r.movie_id: (r.imdb_id, r.tmdb_id) for r in layers["dimension"].collect()}
    assert got == {1: (101, 11), 2: (202, None), 3: (None, None), 4: (404, 44)}


def test_top_movies_tie_break_and_unknown_movie(layers):
    top = reports.report_top_movies(layers["movie"], layers["dimension"], k=2).collect()
    assert [r.movie_id for r in top] == [1, 2]
    top3 = reports.report_top_movies(layers["movie"], layers["dimension"], k=3).collect()
    assert {r.movie_id: r.title for r in top3}[9] is None
