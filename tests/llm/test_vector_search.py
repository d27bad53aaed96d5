"""Vector searches against brute force, with vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from mercato.llm import neighbours, search


def rows(n: int):
    v = np.random.default_rng(3).normal(size=(n, 16)).astype(np.float32)
    v[5] = v[6] = v[7]
    odd = [(n, None), (n + 1, []), (n + 2, [float("nan")] * 16), (n + 3, [1.0, None] * 8), (0, v[0].tolist()), (None, v[1].tolist())]
    return v.astype(np.float64), [*((i, x.tolist()) for i, x in enumerate(v)), *odd]


def test_top_k_is_exact(spark):
    v, data = rows(700)
    found = search.top_k(spark.createDataFrame(data, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(1024 * v).astype(int)
    for q in range(0, 700, 50):
        s = whole @ whole[q]
        want = [(int(i), int(s[i])) for i in np.lexsort((np.arange(700), -s)) if i != q][:10]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == want
    assert len(found) == 140


def test_neighbours_reach_recall(spark):
    v, data = rows(1500)
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = neighbours.search_index(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 20):
        s = v @ v[q]
        s[q] = -np.inf
        hits += len(set(np.argsort(-s)[:20].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 20 * 75


def test_many_equal_vectors_are_all_found(spark):
    v = np.random.default_rng(8).normal(size=(4000, 16)).astype(np.float32).astype(np.float64)
    v[np.random.default_rng(9).choice(4000, 600, replace=False)] = v[17]
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search_index(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 4000, 20):
        s = v @ v[q]
        s[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(4000), -s))[:20].tolist()) & found[q])
    assert hits >= 0.9 * 20 * 200


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search.top_k(none, F.lit(True)).count() == 0
    assert neighbours.search_index(neighbours.build_index(none), none).count() == 0
