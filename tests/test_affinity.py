"""Tag suggestions, coordinated raters and recommendations against plain Python versions; small rows are made up here."""

import itertools
import math
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from reelhouse import jobs
from reelhouse.operators import itemsets, overlaps, pairs
from reelhouse.plans import affinity, coordination, recommendations
from reelhouse.plans.recommendations import STARS, PoorPredictions, best_movies, movie_recommendations

RATINGS = "user_id long, movie_id long, rating double, rating_time long, loaded_at timestamp"


def test_tag_suggestions_equal_plain_version(spark, odd):
    movies = defaultdict(set)
    for r in jobs.Layers(spark, odd).tags.collect():
        tag = " ".join(unicodedata.normalize("NFKC", r.tag or "").lower().split())
        if tag and r.movie_id is not None:
            movies[tag].add(r.movie_id)
    total = len(set().union(*movies.values()))
    least = max(3, 0.05 * total)
    sets = level = {frozenset([t]): m for t, m in movies.items() if len(m) >= least}
    while level:
        joined = {a | b: level[a] & level[b] for a, b in itertools.combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s: m for s, m in joined.items() if len(m) >= least}
        sets = sets | level
    want = {}
    for tags, having in sets.items():
        for tag in tags if len(tags) > 1 else ():
            given = tags - {tag}
            confidence = len(having) / len(sets[given])
            want[tuple(sorted(given)), tag] = len(having), round(confidence, 9), round(confidence * total / len(movies[tag]), 9)
    found = affinity.tag_suggestions(jobs.Layers(spark, odd).tags, min_percent=5.0).collect()
    assert want and {(tuple(r.given), r.suggested): (r.movies, round(r.confidence, 9), round(r.lift, 9)) for r in found} == want
    assert affinity.tag_suggestions(jobs.Layers(spark, odd).tags.where("false")).collect() == []


def test_tag_suggestions_are_not_shuffled(spark):
    """Movies with many tags have far more sets in common than there are tags, so only tags may be moved."""
    rows = [(movie, f"tag {tag}") for movie in range(6) for tag in range(7) if (movie, tag) != (5, 0)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = affinity.tag_suggestions(spark.createDataFrame(rows, "movie_id long, tag string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == sum(size * math.comb(7, size) for size in range(2, 8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    after_search, search, _ = plan.partition("FlatMapGroupsInArrow")
    assert search and "Exchange" not in after_search


def test_companions_of_sets_in_small_steps(monkeypatch):
    """Few sets are extended at once, and the baskets of rare sets are moved together."""
    monkeypatch.setattr(itemsets, "WORDS", 40)
    draw = np.random.default_rng(2)
    has = draw.random((900, 9)) < draw.random((900, 1)) * np.linspace(1, 0.5, 9)
    count = {s: int(has[:, s].all(axis=1).sum()) for size in range(1, 10) for s in itertools.combinations(range(9), size)}
    want = {}
    for given, alone in count.items():
        for other in set(range(9)) - set(given):
            both = count[tuple(sorted((*given, other)))]
            want |= {(given, other): (both, alone)} if both >= 20 else {}
    found = []
    for rarest in range(9):
        having = itemsets._words(np.packbits(has[has[:, rarest]].T, axis=1))
        for batch in itemsets._batches(itemsets._companions(rarest, having, int(has[:, rarest].sum()), 20)):
            found += [(tuple(sorted(r["given"])), r["other"], r["both"], r["alone"]) for r in batch.to_pylist()]
    assert len(found) == len(want) > 500 and {(given, other): tuple(counts) for given, other, *counts in found} == want


def test_closest_members_equal_a_full_search(spark, monkeypatch, tmp_path):
    """Several blocks, and far fewer counts at once than there are pairs."""
    monkeypatch.setattr(overlaps, "ROWS", 200)
    monkeypatch.setattr(overlaps, "CELLS", 64)
    draw = np.random.default_rng(5)
    rows = {(int(u), int(m)) for u, m in zip(draw.integers(0, 60, 900), draw.geometric(0.05, 900))}
    raters = defaultdict(set)
    for user, movie in rows:
        raters[movie].add(user)
    want = {}
    for a in raters:
        near = [(-len(raters[a] & raters[b]) ** 2 / len(raters[b]), b, len(raters[a] & raters[b])) for b in raters if b != a and len(raters[a] & raters[b]) >= 2]
        want |= dict.fromkeys((a, b, n) for _, b, n in sorted(near)[:3])
    spark.createDataFrame(sorted(rows), "user_id long, movie_id long").write.parquet(f"{tmp_path}/rated")
    found = {tuple(r) for r in overlaps.closest(spark.read.parquet(f"{tmp_path}/rated"), "user_id", "movie_id", 2, 3).collect()}
    assert want and set(want) <= found and all(len(raters[a] & raters[b]) == n for a, b, n in found)


def test_arrays_hold_every_pair_of_a_group_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 3)
    rows = [(g, m) for g, size in ((1, 20), (2, 2), (3, 1)) for m in range(size)]
    found = pairs.larger_within(spark.createDataFrame(rows, "g long, m long"), ["g"], "m").collect()
    want = [(g, a, b) for g, size in ((1, 20), (2, 2)) for a, b in itertools.combinations(range(size), 2)]
    assert sorted((r.g, r.low, other) for r in found for other in r.others) == want


def test_coordinated_groups(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 3)
    draw, rows = np.random.default_rng(3), []
    for group, size in enumerate((6, 4, 3)):
        for user in range(size):
            rows += [(100 * group + user, movie, 4.0, 86400 * movie + user) for movie in range(10 * group, 10 * group + 3 + group)]
    # One user links two groups, others rate by chance, and all rate one popular movie alike.
    rows += [(900, m, 4.0, 86400 * m + 5) for m in (0, 1, 2, 10, 11, 12)]
    rows += [(1000 + i, int(m), float(draw.choice(STARS)), 86400 * int(m)) for i in range(40) for m in draw.choice(30, 8, replace=False)]
    rows += [(user, 99, 5.0, 1) for user in sorted({r[0] for r in rows})]
    acts = defaultdict(set)
    for user, movie, rating, time in rows:
        acts[user].add((movie, rating, time // 86400))
    near = defaultdict(set)
    for a, b in itertools.combinations(acts, 2):
        if len({m for m, *_ in acts[a] & acts[b]}) >= 3:
            near[a].add(b)
            near[b].add(a)
    level = {}
    for k in range(1, len(near)):
        left = set(near)
        while gone := {u for u in left if len(near[u] & left) < k}:
            left -= gone
        level |= dict.fromkeys(left, k)
    want = set()
    for user in near:
        group, new = {user}, {user}
        while new:
            new = {v for u in new for v in near[u] if level[v] >= level[user]} - group
            group |= new
        want.add((user, len(near[user]), level[user], min(group), len(group), sum(len(near[u] & group) for u in group) // 2))
    found = coordination.coordinated_raters(spark.createDataFrame([(*r, None) for r in rows], RATINGS).repartition(3))
    assert {tuple(r) for r in found.collect()} == want and len({w[2] for w in want}) > 2
    assert coordination.coordinated_raters(spark.createDataFrame([], RATINGS)).collect() == []


def test_best_movies_are_those_of_a_full_search(monkeypatch):
    monkeypatch.setattr(recommendations, "TILE", 16)
    draw = np.random.default_rng(1)
    movies = pd.DataFrame({"movie_id": np.sort(draw.choice(9999, 300, replace=False)), "bias": draw.normal(size=300).round(1), "factors": list(draw.normal(size=(300, 4)) / 9)})
    movies.loc[:150, "factors"] = pd.Series([np.zeros(4)] * 151)
    users = pd.DataFrame({"user_id": range(20), "bias": draw.normal(size=20), "factors": list(draw.normal(size=(20, 4)))})
    users["rated"] = [draw.choice(movies["movie_id"], n * 14, replace=False) for n in range(20)]
    users.at[19, "rated"] = movies["movie_id"].to_numpy()[3:]
    found = best_movies(users, movies, 3.0, 10)
    for user in users.itertuples():
        scores = [(-min(5.0, max(0.5, 3.0 + user.bias + m.bias + user.factors @ m.factors)), m.movie_id) for m in movies.itertuples() if m.movie_id not in set(user.rated)]
        want = sorted((round(s, 9), m) for s, m in scores)[:10]
        mine = found[found["user_id"] == user.user_id]
        assert [(round(-s, 9), m) for s, m in zip(mine["predicted_rating"], mine["movie_id"])] == want


def test_few_movies_are_compared_with_users_of_small_tastes(monkeypatch):
    """One user with large tastes does not make the others go through the whole catalog."""
    monkeypatch.setattr(recommendations, "TILE", 16)
    draw, looked = np.random.default_rng(2), []
    movies = pd.DataFrame({"movie_id": range(4000), "bias": draw.normal(size=4000) / 3, "factors": list(draw.normal(size=(4000, 4)))})
    users = pd.DataFrame({"user_id": range(50), "bias": 0.0, "factors": [np.full(4, 0.02)] * 49 + [np.full(4, 2.0)], "rated": [np.zeros(0, int)] * 50})
    clip = np.clip
    monkeypatch.setattr(np, "clip", lambda raw, *ends: looked.append(raw.size) or clip(raw, *ends))
    assert len(best_movies(users, movies, 1.0, 10)) == 500
    assert sum(looked) < 50 * 4000 / 4


def test_recommendations(spark):
    """Two tastes: users like either the odd or the even movies."""
    rows = [(u, m, 4.5 if (u + m) % 2 else 1.5, (11 * m + u) % 30, None) for u in range(60) for m in range(30) if (u * 5 + m * 3) % 7]
    ratings = spark.createDataFrame([*rows, (500, 1, 9.0, 1, None), (501, None, 4.0, 1, None)], RATINGS)
    movies = spark.createDataFrame([(m,) for m in range(29)] + [(777,)], "movie_id long")
    warehouse = jobs.new_warehouse(spark)
    found = movie_recommendations(ratings, movies, warehouse).toPandas()
    rated = {(u, m) for u, m, *_ in rows}
    assert set(found["user_id"]) == set(range(60)) and not rated & set(zip(found["user_id"], found["movie_id"])) and found["movie_id"].max() < 29
    best = found[found["rank"] == 1]
    assert ((best["user_id"] + best["movie_id"]) % 2 == 1).mean() > 0.9
    quality = warehouse.read("dwt", "rating_model_quality").first()
    assert quality.ratings == 60 and quality.error < 0.7 * quality.mean_error
    assert warehouse.read("dwt", "rating_model_movies").count() == 30
    with pytest.raises(PoorPredictions):
        movie_recommendations(ratings, movies, warehouse, allowed=0.01)
    assert not math.isnan(warehouse.read("dwt", "rating_model_quality").first().error)
    assert movie_recommendations(spark.createDataFrame([], RATINGS), movies, warehouse).collect() == []
