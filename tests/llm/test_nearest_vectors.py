"""Nearest vectors against every cosine."""

import numpy as np
import pytest

from tillroll.llm.nearest_vectors import nearest_vectors


def table(spark, rows):
    values = [(int(k), [float(x) for x in row], 0.0) for k, row in rows]
    return spark.createDataFrame(values, "vec_id long, embedding array<double>, score double")


def by_all_cosines(rows, queries, k):
    unit = {i: np.array(v) / np.sqrt(np.dot(v, v)) for i, v in rows}
    found = {}
    for q in queries:
        scores = sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def by_query(found):
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_factor_one_is_exact(spark, shard_rows):
    random = np.random.default_rng(3)
    rows = [(k, random.normal(size=5).tolist()) for k in range(1500)]
    rows += [(k, rows[0][1]) for k in range(1500, 2000)]  # a quarter of the rows are copies of one vector
    rows += [(k, [2 * x for x in rows[7][1]]) for k in range(2000, 2010)]
    vectors = table(spark, rows)
    queries = [*range(0, 2010, 50), 7]
    found = nearest_vectors(vectors, vectors.where(vectors.vec_id.isin(queries)), k=5, factor=1.0, shard_rows=shard_rows)
    assert by_query(found) == by_all_cosines(rows, queries, 5)


def test_relaxed_search_finds_nearly_all(spark):
    random = np.random.default_rng(4)
    rows = [(k, random.normal(size=64).tolist()) for k in range(4000)]
    vectors = table(spark, rows)
    queries = list(range(0, 4000, 50))
    found = by_query(nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5))
    exact = by_all_cosines(rows, queries, 5)
    assert sum(len(set(found[q]) & set(exact[q])) for q in queries) >= 0.95 * 5 * len(queries)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [2.0**-600, 2.0**-600]), (5, [0.0, 0.0]), (6, None), (7, []),
        (8, [None, 1.0]), (9, [float("nan"), 1.0]), (10, [1.0, float("-inf")]), (11, [1.0, 2.0, 3.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = by_query(nearest_vectors(vectors, vectors, k=5))
    half = round(float(np.sqrt(0.5)), 12)
    assert found == {
        1: [(2, half), (4, half), (3, 0.0)],
        2: [(4, 1.0), (1, half), (3, half)],
        3: [(2, half), (4, half), (1, 0.0)],
        4: [(2, 1.0), (1, half), (3, half)],
    }


def test_empty_tables(spark):
    vectors = table(spark, [(1, [1.0]), (2, [2.0])])
    assert nearest_vectors(vectors.limit(0), vectors, k=2).collect() == []
    assert nearest_vectors(vectors, vectors.limit(0), k=2).collect() == []
    assert by_query(nearest_vectors(vectors, vectors, k=2)) == {1: [(2, 1.0)], 2: [(1, 1.0)]}
