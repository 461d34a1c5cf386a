"""Exact top-k search against a full scan, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from gavel.llm import nearest


def test_search_equals_a_full_scan(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-40, 40, (700, 12))
    values[100:160] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    vectors = spark.createDataFrame([*rows, (900, None), (901, [1, None] + [0] * 10)],
                                    "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 50 = 0")
    index = nearest.build_index(vectors, block_vectors=100)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in nearest.search(index, queries, k=5, query_vectors=6).collect()}
    expected = {}
    for q in range(0, 700, 50):
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(order)}
    assert got == expected


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    found = nearest.search(nearest.build_index(vectors), vectors, k=5).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2, 11), (2, 1, 1, 11)}
    none = vectors.limit(0)
    assert nearest.search(nearest.build_index(none), none, k=5).count() == 0
