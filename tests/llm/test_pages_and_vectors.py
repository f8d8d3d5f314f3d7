"""URL rules and vector links on rows made up here."""

import numpy as np

from reelhouse.llm import near_vectors, url_rules

PAGES, VECTORS = "page_id long, url string, host string", "vec_id long, embedding array<double>, kept int"


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), (None, "/", "block")], url_rules.RULES)
    urls = ["http://A.com/x/1?q#f", "https://c.b.a.com/x/", "http://ba.com/x/", "http://a.com", "a.com/x/", None, "http://a.org/x/", "http://a.com/x/1"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], PAGES), rules).collect()}
    assert found == {
        0: ("a.com", "/x/1", "a.com/x/", "block"), 1: ("c.b.a.com", "/x/", "b.a.com/x/", "allow"), 2: ("ba.com", "/x/", "com/", "allow"),
        3: ("a.com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.org", "/x/", None, "allow"), 7: ("a.com", "/x/1", "a.com/x/", "block"),
    }
    assert url_rules.judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 32))
    points = np.concatenate([centres[i % 40] + draw.normal(size=32) * 0.15 for i in range(400)]).reshape(400, 32)
    points[7] = points[3]
    rows = [(i, [float(x) for x in p], None) for i, p in enumerate(points)]
    odd = [(900, None, None), (901, [0.0] * 32, None), (902, [float("nan")] * 32, None), (903, [], None), (904, [1.0, None], None), (905, [1.0, 2.0], None)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(400)] == list(links)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
