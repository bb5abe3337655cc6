"""Nearest vectors against all pairs, and verdicts on URLs."""

import numpy as np
import pytest

from catalogflow.llm import neighbours, urls


def _nearest(rows, query, count):
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    vector = dict(usable)[query]
    scores = sorted((-float(np.dot(vector, v)), i) for i, v in usable if i != query)
    return [(i, -s) for s, i in scores[:count]]


def test_graph_search_finds_most_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    rng = np.random.default_rng(5)
    rows = [(i, (v * rng.uniform(0.5, 2)).tolist()) for i, v in enumerate(rng.normal(size=(4000, 16)))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(frame, frame.where("vec_id % 100 = 0")).toPandas()
    hits = sum(len({i for i, _ in _nearest(rows, q, 20)} & set(own.vec_id)) for q, own in found.groupby("query_id"))
    assert len(found) == 40 * 20 and hits / len(found) >= 0.9


@pytest.mark.parametrize("odd", [[1.0] * 17, [1e6] + [0.0] * 15], ids=["one component more", "far longer"])
def test_one_odd_vector_leaves_the_others_their_nearest(spark, odd):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(2000, 16)))] + [(2001, odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(frame, frame.where("vec_id % 100 = 0")).toPandas()
    alike = [(i, v) for i, v in rows if len(v) == 16]
    hits = sum(len({i for i, _ in _nearest(alike, q, 20)} & set(own.vec_id)) for q, own in found.groupby("query_id"))
    assert len(found) == 20 * 20 and hits / len(found) >= 0.9


def test_small_and_odd_vectors_are_searched_exactly(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(40)] + [(50, [2.0, 1.0]), (51, [-1.0, 0.0]), (60, None), (61, [0.0, 0.0]), (62, [None, 1.0]), (63, [float("nan"), 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(frame, frame.where("vec_id in (3, 50, 60, 61)")).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {3, 50}
    for query in (3, 50):
        own = [r for r in got if r.query_id == query]
        assert [r.rank for r in own] == list(range(1, 21))
        assert [(r.vec_id, pytest.approx(r.score)) for r in own] == _nearest(rows, query, 20)
    assert neighbours.nearest_vectors(frame.where("false"), frame).count() == 0


def test_rules_decide_before_the_model(spark):
    cases = [
        ("http://A.Net/x", "a.net", "/x", "net/", "block"),
        ("https://www.example.net/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://kids.org/fr/", "kids.org", "/fr/", "org/fr/", "allow"),
        ("http://internet/", "internet", "/", None, None),
        ("http://net", "net", "", None, None),
        ("https://best-casino.example/free-spins", "best-casino.example", "/free-spins", None, "block"),
        ("https://library.example/en/12", "library.example", "/en/12", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "page_id long, url string")
    for r in urls.judge_urls(frame).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.judge_urls(frame.where("false")).count() == 0
