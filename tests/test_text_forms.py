"""Tag normal forms and genre list checks against direct Python versions."""

import unicodedata
from collections import Counter, defaultdict

from reelhouse import jobs
from reelhouse.functions.text import value_text
from reelhouse.plans import quality
from reelhouse.sources.inputs import INPUT_SCHEMAS


def _python_normal(tag):
    folded = " ".join(unicodedata.normalize("NFKC", tag).lower().split())
    return folded or None


def test_normalized_tag_dist_matches_python(spark, odd):
    tags = jobs.typed_tags(spark, odd).collect()
    counts = defaultdict(Counter)
    for t in tags:
        if t.movie_id is None or t.tag is None:
            continue
        n = _python_normal(t.tag)
        if n is not None:
            counts[t.movie_id][n] += 1
    want = {
        m: (sum(c.values()), " | ".join(f"{k}({v})" for k, v in sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))))
        for m, c in counts.items()
    }
    got = {r.movie_id: (r.tags_cnt, r.movie_tags_dist) for r in jobs.movie_tag_dist_normalized(spark, odd).collect()}
    assert got == want


def test_normal_form_laws(spark):
    # Made-up variants of one tag: case, white space, composed and decomposed accents.
    rows = [(1, 1, t, 0, None) for t in ["Café  Noir", " café noir\t", "CAFÉ NOIR", "café noir"]]
    rows.append((1, 1, "   ", 0, None))
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["tags"])
    from reelhouse.plans.analysis import movie_tag_dist_normalized

    out = movie_tag_dist_normalized(df).collect()
    assert [(r.tags_cnt, r.movie_tags_dist) for r in out] == [(4, "café noir(4)")]


def test_genre_list_check_cases(spark):
    rows = [
        (1, "Drama|Comedy"), (2, None), (3, "Drama|drama"), (4, "(no genres listed)|Drama"),
        (5, "Drama|Drama"), (6, "Drama|"), (7, "(no genres listed)"), (8, "Sci-Fi|Film-Noir|Children's"),
    ]
    movies = spark.createDataFrame(rows, INPUT_SCHEMAS["movies"].replace("title string, ", "")).selectExpr(
        "movie_id", "'t' AS title", "genres"
    )
    got = {r.movie_id: r.problem for r in quality.genre_list_check(movies).collect()}
    assert got == {2: "null_genres", 3: "unknown_genre", 4: "marker_not_alone", 5: "repeated_genre", 6: "unknown_genre"}


def test_values_are_written_without_exponents(spark):
    values = [4.0, 2.25, 0.0001, -0.00012, 1e7, -12345678.5, 1.5e22, float("nan")]
    found = spark.createDataFrame([(v,) for v in values], "v double").select(value_text("v")).collect()
    assert [r[0] for r in found] == ["4.0", "2.25", "0.0001", "-0.00012", "10000000.0", "-12345678.5", "15000000000000000000000.0", "NaN"]
