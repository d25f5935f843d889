"""Exact search for the largest integer inner products by pivot-table elimination.

Components are turned into whole numbers first, so scores and ties are exact. Each
shard keeps the distances of its vectors to some pivots. By the triangle inequality,
the largest difference between a query's and a vector's distance to a pivot is a lower
bound on their own distance, and so gives an upper bound on their inner product.
Vectors are evaluated from the highest bound down until no bound left can reach the
worst score kept.

Vectors that are null, empty or hold a null or non-finite component take no part. Ties
go to the smaller id; with fewer than ``k`` candidates all are returned. Scaled
components must stay below 2^23 in size, far above those of embeddings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.vector_blocks import SHARD_ROWS, best_of_all, packed, query_blocks, usable

PIVOTS = 24
STEP = 256


def pivot_table(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Pivots lie far from each other: each next one is the vector farthest from all before it."""
    nearest, at, pivots, distances = np.full(len(vectors), np.inf), 0, [], []
    for _ in range(min(PIVOTS, len(vectors))):
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        pivots.append(vectors[at])
        distances.append(distance)
        nearest = np.minimum(nearest, distance)
        at = int(np.argmax(nearest))
    return {"ids": ids, "vectors": vectors, "pivots": np.array(pivots), "distances": np.array(distances)}


def search_pivots(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids of one shard for each query of one block."""
    dim = row["dim"]
    matrix = lambda name: np.frombuffer(row[name]).reshape(-1, dim)
    ids, query_ids = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "query_ids"))
    vectors, queries, pivots = matrix("vectors"), matrix("query_vectors"), matrix("pivots")
    distances = np.frombuffer(row["distances"]).reshape(len(pivots), -1)
    norms = (vectors**2).sum(axis=1)
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        to_pivots = np.sqrt(((pivots - query) ** 2).sum(axis=1))
        least = np.abs(distances - to_pivots[:, None]).max(axis=0)
        bound = ((query**2).sum() + norms - least**2) / 2
        slack = 1e-9 * (abs(bound).max() + 1)
        order = np.argsort(-bound, kind="stable")
        near, scores = ids[:0], np.empty(0)
        for start in range(0, len(order), STEP):
            if len(near) == k and bound[order[start]] + slack < scores[-1]:
                break
            some = order[start:start + STEP]
            some = some[ids[some] != query_id]
            near = np.concatenate([near, ids[some]])
            scores = np.concatenate([scores, vectors[some] @ query])
            top = np.lexsort((near, -scores))[:k]
            near, scores = near[top], scores[top]
        found.append((np.full(len(near), query_id), near, scores.astype(np.int64)))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product of floor(scale * x),
    itself left out: query_id, rank, vec_id, score."""
    def whole(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))
        return (own.filter(F.col("id").isNotNull() & usable(F.col("vec")))
                .withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale).cast("double"))))

    index = packed(whole(vectors), shard_rows, "shard", pivot_table,
                   "ids binary, vectors binary, pivots binary, distances binary")
    return best_of_all(index, query_blocks(whole(queries)), lambda row: search_pivots(row, k), k, "bigint")
