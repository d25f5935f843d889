"""Approximate search for the largest inner products with vantage-point trees.

Each shard holds one tree. An extra component, which gives all vectors of a shard the
same length, turns the largest inner product into the smallest distance, so the
triangle inequality holds. A branch is skipped once its lower bound exceeds ``factor``
times the distance of the worst match kept: 1 gives the exact result, less is faster
and may miss some neighbours.

Vectors that are null, empty, all zero or hold a null or non-finite component take no
part, neither as query nor as candidate. Equal vectors share one place in a tree, and
ties go to the smaller id. With fewer than ``k`` candidates all are returned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.vector_blocks import SHARD_ROWS, best_of_all, packed, query_blocks, usable

LEAF = 48
NODE = np.dtype([("start", "i4"), ("end", "i4"), ("inner", "i4"), ("outer", "i4"), ("point", "i4"),
                 ("inner_far", "f8"), ("outer_near", "f8"), ("outer_far", "f8")])


def tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """The shard's distinct vectors in tree order, the nodes, and the ids of each distinct vector."""
    rows = vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, first, copy_of = np.unique(rows, return_index=True, return_inverse=True)
    distinct = vectors[first]
    norms = (distinct**2).sum(axis=1)
    lifted = np.column_stack([distinct, np.sqrt(np.maximum(norms.max() - norms, 0))])
    order, nodes, open_nodes = np.arange(len(first)), [], [(0, len(first), -1, "")]
    while open_nodes:
        start, end, above, side = open_nodes.pop()
        if above >= 0:
            nodes[above][side] = len(nodes)
        node = {"start": start, "end": end, "inner": -1, "outer": -1, "point": -1,
                "inner_far": 0.0, "outer_near": 0.0, "outer_far": 0.0}
        nodes.append(node)
        if end - start > LEAF:
            own = order[start:end]
            point = own[np.argmax(((lifted[own] - lifted[own[0]]) ** 2).sum(axis=1))]
            distance = np.sqrt(((lifted[own] - lifted[point]) ** 2).sum(axis=1))
            by_distance = np.argsort(distance, kind="stable")
            order[start:end], distance = own[by_distance], distance[by_distance]
            middle = (end - start) // 2
            node |= {"point": point, "inner_far": distance[middle - 1],
                     "outer_near": distance[middle], "outer_far": distance[-1]}
            open_nodes += [(start, start + middle, len(nodes) - 1, "inner"), (start + middle, end, len(nodes) - 1, "outer")]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    table = np.array([tuple(n[f] for f in NODE.names) for n in nodes], dtype=NODE)
    table["point"] = np.where(table["point"] >= 0, place[table["point"]], -1)
    by_place = np.argsort(place[copy_of], kind="stable")
    return {"ids": ids[by_place], "copies": np.bincount(place[copy_of], minlength=len(order)),
            "vectors": distinct[order], "nodes": table}


def search_tree(row: dict, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids of one shard for each query of one block."""
    dim = row["dim"]
    vectors = np.frombuffer(row["vectors"]).reshape(-1, dim)
    nodes = np.frombuffer(row["nodes"], dtype=NODE)
    query_ids = np.frombuffer(row["query_ids"], dtype=np.int64)
    queries = np.frombuffer(row["query_vectors"]).reshape(-1, dim)
    norms = (vectors**2).sum(axis=1)
    longest = norms.max()
    reach = (queries**2).sum(axis=1) + longest
    keep = k + 1  # one place for the query itself
    ids, copies = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["copies"], dtype=np.int64)
    ends = np.cumsum(copies)
    first_ids = np.append(ids[ends - copies], np.iinfo(np.int64).max)  # the last one stands for an empty place
    best = np.full((len(queries), keep), -np.inf)
    rows = np.full((len(queries), keep), -1, dtype=np.int64)

    def visit(at: int, active: np.ndarray, bound: np.ndarray) -> None:
        """``bound``: the least distance that a vector below this node can have from each active query."""
        worst = np.sqrt(np.maximum(reach[active] - 2 * best[active, -1], 0))
        near = bound <= factor * worst + 1e-9
        active, bound = active[near], bound[near]
        if not len(active):
            return
        node = nodes[at]
        if node["inner"] < 0:
            start, end = node["start"], node["end"]
            # A matrix product rounds each score in its own way; those that may count are summed alike, so that ties are ties.
            product = queries[active] @ vectors[start:end].T
            query, vector = np.nonzero(product >= (best[active, -1] - 1e-9 * (1 + reach[active]))[:, None])
            found = np.full(product.shape, -np.inf)
            found[query, vector] = (queries[active[query]] * vectors[start + vector]).sum(axis=1)
            scores = np.concatenate([best[active], found], axis=1)
            places = np.concatenate([rows[active], np.broadcast_to(np.arange(start, end), (len(active), end - start))], axis=1)
            top = np.lexsort((first_ids[places], -scores), axis=1)[:, :keep]
            best[active] = np.take_along_axis(scores, top, axis=1)
            rows[active] = np.take_along_axis(places, top, axis=1)
            return
        distance = np.sqrt(np.maximum(reach[active] - 2 * queries[active] @ vectors[node["point"]], 0))
        inner = np.maximum(bound, distance - node["inner_far"])
        outer = np.maximum(bound, np.maximum(node["outer_near"] - distance, distance - node["outer_far"]))
        inside = inner <= outer
        visit(node["inner"], active[inside], inner[inside])
        visit(node["outer"], active, outer)
        visit(node["inner"], active[~inside], inner[~inside])

    visit(0, np.arange(len(queries)), np.zeros(len(queries)))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, query in enumerate(query_ids):
        own = rows[i][rows[i] >= 0]
        score = (queries[i] * vectors[own]).sum(axis=1)
        places = [ids[ends[r] - copies[r]:ends[r]][:k + 1] for r in own]
        near = np.concatenate(places)
        score = np.repeat(score, [len(p) for p in places])
        others = near != query
        near, score = near[others], score[others]
        top = np.lexsort((near, -score))[:k]
        found.append((np.full(len(top), query), near[top], score[top]))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.8,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` by inner product, itself left out:
    query_id, rank, vec_id, score. Both tables have an id and a vector column."""
    def clean(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))
        return own.filter(F.col("id").isNotNull() & usable(F.col("vec")) & F.exists("vec", lambda x: x != 0))

    index = packed(clean(vectors), shard_rows, "shard", tree, "ids binary, copies binary, vectors binary, nodes binary")
    return best_of_all(index, query_blocks(clean(queries)), lambda row: search_tree(row, k, factor), k, "double")
