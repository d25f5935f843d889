"""Both vector searches against brute force, with equal vectors, ties and rows that take no part."""

import numpy as np
import pytest

from sessionflow.llm.exact_top_k import exact_top_k
from sessionflow.llm.nearest_vectors import nearest_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(1)
    good = random.normal(size=(700, 12)).astype(np.float32)
    good[100:140] = good[100]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    rows += [(700, None), (701, []), (702, [0.0] * 12), (703, [float("nan")] * 12), (704, [None] + [1.0] * 11),
             (705, [float("inf")] * 12), (706, [1.0, 2.0])]
    return good.astype(float), spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").persist()


def brute(matrix, query, k):
    scores = (matrix * matrix[query]).sum(axis=1)
    order = np.lexsort((np.arange(len(matrix)), -scores))
    return [i for i in order if i != query][:k]


def found(result):
    rows = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        rows.setdefault(r.query_id, []).append(r.vec_id)
    return rows


def test_factor_one_is_exact_and_less_finds_most(vectors):
    matrix, table = vectors
    queries = table.where("vec_id % 20 = 0")
    exact = found(nearest_vectors(table, queries, factor=1.0, shard_rows=200))
    truth = {q: brute(matrix, q, 20) for q in range(0, 700, 20)}
    assert exact == truth
    relaxed = found(nearest_vectors(table, queries, shard_rows=200))
    assert np.mean([len(set(relaxed[q]) & set(truth[q])) / 20 for q in truth]) >= 0.9


@pytest.mark.parametrize("shard_rows", [100, 4096])
def test_ties_between_different_vectors_go_to_the_smaller_id(spark, shard_rows):
    """300 vectors that differ, but have the same inner product with the query, and some nearer and farther ones."""
    random = np.random.default_rng(5)
    matrix = random.normal(size=(400, 12)).astype(np.float32)
    matrix[:, 0] = np.where(np.arange(400) % 4 < 3, 0.7, matrix[:, 0] * 0.5)
    matrix[399] = [1] + [0] * 11
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<float>")
    got = found(nearest_vectors(table, table.where("vec_id = 399"), k=60, factor=1.0, shard_rows=shard_rows))
    assert got == {399: brute(matrix.astype(float), 399, 60)}


def test_pivots_are_exact(vectors):
    matrix, table = vectors
    got = found(exact_top_k(table, table.where("vec_id % 50 = 0 and vec_id < 700"), shard_rows=200))
    whole = np.floor(matrix * 256)
    assert got == {q: brute(whole, q, 5) for q in range(0, 700, 50)}


def test_no_rows(vectors):
    none = vectors[1].limit(0)
    assert nearest_vectors(none, none).count() == exact_top_k(none, none).count() == 0
