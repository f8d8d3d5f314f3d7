"""Clusters, resampling and mixing against plain Python versions, with odd rows that are made up here."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from reelhouse.llm import centroids, mixing, resampling
from reelhouse.llm.checksums import crc32_of_spans
from reelhouse.llm.common import table

VECTORS = "vec_id long, embedding array<double>, cluster string"
DOCS = "doc_id long, text string, source string, rank string, size string"


def test_checksums_equal_zlib():
    draw = np.random.default_rng(5)
    data = draw.integers(0, 256, 40_000).astype(np.uint8)
    starts = draw.integers(0, 10_000, 500)
    lengths = np.concatenate((np.arange(1, 491), draw.integers(5_000, 30_000, 10)))
    want = [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert crc32_of_spans(data, starts, lengths).tolist() == want


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    places = [v for _, v in order[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    closest = lambda v: min(range(len(places)), key=lambda c: (far(v, places[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v), []).append(v)
        places = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else p for i, p in enumerate(places)]
    return {i: (closest(v), far(v, places[closest(v)])) for i, v in kept}


def test_clusters_equal_plain_version(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in table(spark, odd, "embeddings").limit(150).collect()]
    rows = list({i: v for i, v in rows if i is not None}.items())
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], VECTORS)
    found = centroids.cluster_vectors(vectors, clusters=7, rounds=3).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == plain_clusters(rows, 7, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}


def test_odd_vectors(spark):
    one, nan = [0.5] * 64, float("nan")
    rows = [(1, one), (1, one), (2, None), (3, []), (4, one[:-1]), (5, [*one[:-1], None]), (6, [*one[:-1], nan]), (7, [*one[:-1], 1e300]), (None, [0.25] * 64)]
    found = centroids.cluster_vectors(spark.createDataFrame([(*r, None) for r in rows], VECTORS))
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def plain_features(text, runs):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("runs", [1, 3])
@pytest.mark.parametrize("text", [None, "", " ,", "a", "Two, words!", "é ÀB c1  d_e", " x" * 50, "long" * 900 + " end."])
def test_feature_buckets(text, runs):
    words, features = plain_features(text, runs)
    found = resampling.feature_buckets(text, runs, 10_000)
    assert found[0] == len(words) and found[1].tolist() == [zlib.crc32(f.encode()) % 10_000 for f in features]


def test_resample_equals_plain_version(spark, odd):
    docs, target = table(spark, odd, "documents"), table(spark, odd, "benchmark")
    rows = [(r.doc_id, *plain_features(r.text, 2)) for r in docs.collect()]
    counts = np.zeros((2, 500), np.int64)
    for side, texts in enumerate(([f for *_, f in rows], [plain_features(r.text, 2)[1] for r in target.collect()])):
        for feature in (f for found in texts for f in found):
            counts[side, zlib.crc32(feature.encode()) % 500] += 1
    s, t = counts.tolist()
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 500) / ((a + 1) * (sum(t) + 500)))) for a, b in zip(s, t)]
    scored = []
    for doc_id, words, features in rows:
        weight = sum(gains[zlib.crc32(f.encode()) % 500] for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((len(words) >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, weight, len(features)))
    able = sorted((-score, doc_id) for long, score, doc_id, *_ in scored if long)
    drawn = [(i + 1, -score, doc_id) for i, (score, doc_id) in enumerate(able[:len(able) * 25 // 100])]
    found = resampling.resample(docs, target, percent=25, runs=2, buckets=500).select("document.doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in found) == sorted((d, n, w, s) for _, s, d, w, n in scored)
    assert sorted((r.rank, r.score, r.doc_id) for r in found if r.rank) == drawn


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and long texts, a repeated row, a missing id and source, and columns named like results."""
    texts = [None, "", "one two three", "x " * 40_000, "a b c d", "a b c d", "word"]
    rows = [(i, t, "ab"[i % 2], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", None, None, None)], DOCS)


def test_odd_documents(spark, odd_docs):
    none = spark.createDataFrame([], DOCS)
    drawn = resampling.resample(odd_docs, odd_docs, least=3, percent=50).collect()
    assert len(drawn) == 9 and sorted(r.rank for r in drawn if r.rank) == [1, 2, 3] and {r.document["rank"] for r in drawn} == {"clash", None}
    assert all(r.rank is None for r in drawn if r.document.text in (None, "", "word"))
    assert resampling.resample(none, none).collect() == [] == mixing.mix(none, [1]).collect()
    mixed = mixing.mix(odd_docs, [3, 1], epochs=3).collect()
    assert len(mixed) == 9 and all(0 <= r.taken <= 3 * r.size for r in mixed)
    assert mixed and sum(r.taken for r in mixed) == pytest.approx(1.5 * sum(r.size for r in mixed), abs=3)


def test_mixture_meets_its_targets(spark, odd):
    docs = table(spark, odd, "documents")
    found = mixing.mix(docs, [5, 2, 1]).select("document.doc_id", "document.source", "document.text", "size", "source_size", "target", "taken").toPandas()
    assert (found["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in found["text"]]).all()
    sizes = found.groupby("source", dropna=False)["size"].sum()
    names = sorted(sizes.index, key=lambda s: (not isinstance(s, str), s if isinstance(s, str) else ""))
    weight = {s if isinstance(s, str) else None: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    limit = {s if isinstance(s, str) else None: 2.0 * n for s, n in sizes.items()}
    # The level at which the sources, each up to its limit, hold the total.
    low, high = 0.0, 3.0 * sum(sizes)
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(limit[s], level * weight[s]) for s in limit) < 1.5 * sum(sizes) else (low, level)
    for source, rows in found.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert rows["target"].iloc[0] == pytest.approx(min(limit[source], high * weight[source]))
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 1
    again = mixing.mix(docs.repartition(5), [5, 2, 1]).select("document.doc_id", "taken").toPandas()
    assert sorted(zip(found["doc_id"], found["taken"])) == sorted(zip(again["doc_id"], again["taken"]))


def test_mixed_texts(spark, odd_docs):
    mixture = mixing.mix(odd_docs.where("doc_id <> 3"), [1, 1], share=1.3)
    texts = mixing.mixed_texts(mixture).collect()
    assert sum(len(r.text.split()) for r in texts) == mixture.selectExpr("sum(taken)").first()[0]
