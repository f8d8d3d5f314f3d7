"""Groups of duplicate movies against a direct Python version."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from reelhouse import jobs
from reelhouse.plans.dimensions import movie_dimension
from reelhouse.plans.duplicates import duplicate_movies
from reelhouse.sources.inputs import read_inputs


def _expected(inputs) -> set[tuple]:
    """Groups found by merging sets one trait at a time."""
    titles = {r.movie_id: r.title for r in inputs["movies"].collect()}
    traits = defaultdict(set)
    for movie, title in titles.items():
        traits["title", " ".join(unicodedata.normalize("NFKC", title).lower().split())].add(movie)
    for r in movie_dimension(inputs["movies"], inputs["links"]).collect():
        traits["imdb", r.imdb_id].add(r.movie_id)
        traits["tmdb", r.tmdb_id].add(r.movie_id)
    group = {movie: {movie} for movie in titles}
    for (_, value), same in traits.items():
        if value not in (None, ""):
            merged = set().union(*(group[m] for m in same))
            group.update(dict.fromkeys(merged, merged))
    counts = [Counter(r[0] for r in inputs[feed].select("movie_id").collect()) for feed in ("ratings", "tags")]
    return {(min(g), m, titles[m], len(g), counts[0][m], counts[1][m]) for m, g in group.items() if len(g) > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = jobs.duplicate_movies(spark, path).collect()
    want = _expected(read_inputs(spark, path))
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_matches_chain(spark):
    """Made-up movies: 9 and 7 share a title, 7 and 8 an id; 5 stands alone, 3 and 4 have blank titles."""
    movies = spark.createDataFrame(
        [(9, "The  Film ", None), (7, "the film", None), (8, "Other", None), (5, "Alone", None), (3, " ", None), (4, "", None)],
        "movie_id long, title string, genres string",
    )
    links = spark.createDataFrame(
        [(7, "0012", None), (7, "13", ""), (8, "13", "x"), (5, "14", None), (99, "14", None)], "movie_id long, imdb_id string, tmdb_id string"
    )
    ratings = spark.createDataFrame([(7,), (7,), (None,), (5,)], "movie_id long")
    rows = {tuple(r) for r in duplicate_movies(movies, links, ratings, ratings.where("movie_id = 5")).collect()}
    assert rows == {(7, 7, "the film", 3, 2, 0), (7, 8, "Other", 3, 0, 0), (7, 9, "The  Film ", 3, 0, 0)}
    assert duplicate_movies(movies.limit(0), links, ratings, ratings).count() == 0
