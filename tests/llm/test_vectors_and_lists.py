"""Vector search against brute force, and URL lists on a worked-out example."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.exact_search import exact_top_k
from blotter.llm.routed_search import approximate_neighbours, fit_router, parts_for
from blotter.llm.url_lists import judge_captures


def _vectors(spark, n: int):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 12))
    values = centres[draw.integers(8, size=n)] + 0.3 * draw.normal(size=(n, 12))
    values[n // 2 : n // 2 + 30] = values[0]  # ties
    odd = [(n, None), (n + 1, [float("nan")] * 12), (n + 2, [None] * 12), (n + 3, [1.0]), (None, [1.0] * 12), (n + 4, [float("inf")] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + odd
    return values.astype(np.float32).astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def _nearest(values: np.ndarray, i: int, k: int) -> list[int]:
    scores = (values * values[i]).sum(axis=1)
    scores[i] = -np.inf
    return np.lexsort((np.arange(len(values)), -scores))[:k].tolist()


def test_exact_search_matches_brute_force(spark):
    values, vectors = _vectors(spark, 900)
    rows = exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256).collect()
    whole = np.floor(values * 256)
    for i in range(0, 900, 50):
        own = sorted((r for r in rows if r.query_id == i), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == _nearest(whole, i, 5)
        assert [r.score for r in own] == [int(whole[i] @ whole[r.vec_id]) for r in own]
    assert exact_top_k(vectors.limit(0), F.col("vec_id") % 50 == 0, k=5, scale=256).count() == 0


def test_routed_search_finds_nine_of_ten(spark):
    values, vectors = _vectors(spark, 2000)
    rows = approximate_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20).collect()
    found = {i: {r.vec_id for r in rows if r.query_id == i} for i in range(0, 2000, 20)}
    assert all(len(x) == 20 for x in found.values())
    assert np.mean([len(found[i] & set(_nearest(values, i, 20))) / 20 for i in found]) >= 0.9
    assert approximate_neighbours(vectors.limit(0), F.col("vec_id") % 20 == 0, k=20).count() == 0


def test_routed_search_fills_its_lists_where_parts_are_empty(spark):
    # Ten directions only, each a block of equal vectors, so that most parts stay empty or small.
    directions = np.random.default_rng(8).normal(size=(10, 6))
    values = np.repeat(directions, [300, 40, 30, 8, 7, 6, 5, 4, 3, 2], axis=0)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    rows = approximate_neighbours(vectors, F.col("vec_id") % 5 == 0, k=20, recall=0.1).collect()
    assert len(rows) == 81 * 20


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    entries = [("Bad.example", "spam", True, day(2)), ("bad.example", "spam", False, day(4)), ("bad.example", "spam", True, day(6)), ("bad.example", "ads", True, day(6)), (None, "spam", True, day(1))]
    captures = [(f"https://u@a.BAD.example:80/{m}", day(m)) for m in (1, 2, 3, 4, 6)] + [("https://notbad.example", day(3)), (None, day(3)), ("no url", day(3)), ("http://bad.example", None)]
    rows = judge_captures(
        spark.createDataFrame(captures, "url string, fetched_at timestamp"), spark.createDataFrame(entries, "domain string, category string, listed boolean, day timestamp")
    ).collect()
    found = {(r.url, r.fetched_at): r.categories for r in rows}
    assert [found[x] for x in captures] == [[], ["spam"], ["spam"], [], ["ads", "spam"], [], [], [], []]
    assert all(r.blocked == bool(r.categories) for r in rows)


def test_clustered_vectors_are_found_in_few_of_many_parts(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(100, 16))
    vectors = centres[draw.integers(0, 100, 6000)] + 0.4 * draw.normal(size=(6000, 16))
    assert [parts_for(n) for n in (0, 1000, 60_000, 10**6, 10**12)] == [16, 16, 32, 128, 256]
    router = fit_router(vectors, 32)
    assert router.visits <= 8
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = approximate_neighbours(table, F.col("vec_id") % 100 == 0, k=20, parts=32).toPandas()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    best = {(100 * i, x) for i, row in enumerate(scores) for x in np.argsort(-row)[:20]}
    assert len(found) == 1200 and len(best & set(zip(found["query_id"], found["vec_id"], strict=True))) >= 0.9 * 1200
