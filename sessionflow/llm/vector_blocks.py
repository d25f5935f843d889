"""Brings blocks of query vectors and shards of indexed vectors together.

Vectors are dealt into shards of bounded size by a hash of their id. One task turns
each shard into one index row; queries are packed into blocks; each block meets each
shard once, and every query keeps its best ``k`` over all shards. Only vectors of
equal length are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import kept_table, map_batches

SHARD_ROWS = 4096
BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is given, not empty and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def packed(vectors: DataFrame, rows: int, part: str, build: Callable[[np.ndarray, np.ndarray], dict],
           schema: str) -> DataFrame:
    """One row per ``part`` of about ``rows`` of the ``vectors`` (id, vec of double), with what ``build``
    makes of its ids and matrix."""
    parts = max(1, -(-vectors.count() // rows))
    keyed = vectors.select(F.size("vec").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(part), "id", "vec")

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        dim = key[0].as_py()
        ids = table["id"].to_numpy()
        matrix = table["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        order = np.argsort(ids, kind="stable")
        made = build(ids[order], np.ascontiguousarray(matrix[order]))
        return pa.table({"dim": pa.array([dim], pa.int32()), part: pa.array([key[1].as_py()], pa.int64()),
                         **{name: pa.array([value.tobytes()], pa.binary()) for name, value in made.items()}})

    return keyed.groupBy("dim", part).applyInArrow(pack, f"dim int, {part} bigint, {schema}")


def best_of_all(index: DataFrame, blocks: DataFrame, search: Callable[[dict], tuple], k: int,
                score_type: str) -> DataFrame:
    """Each query's ``k`` best rows: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    ``search`` gets the columns of one shard and one block by name and returns
    (query ids, vec ids, scores), at most ``k`` for each query.
    """
    index = kept_table(index, "vector-index")
    shards = index.groupBy("dim").agg(F.collect_set("shard").alias("shards"))
    pairs = blocks.join(shards, "dim").withColumn("shard", F.explode("shards")).drop("shards").join(index, ["dim", "shard"])

    def work(batch: pa.RecordBatch) -> dict:
        found = [search(row) for row in batch.to_pylist()]
        joined = lambda i: np.concatenate([f[i] for f in found])
        return {"query_id": joined(0), "vec_id": joined(1), "score": joined(2)}

    found = map_batches(pairs, work, f"query_id bigint, vec_id bigint, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def query_blocks(queries: DataFrame) -> DataFrame:
    """The queries (id, vec of double) packed into blocks: dim, block, query_ids, query_vectors."""
    return packed(queries, BLOCK_ROWS, "block", lambda ids, x: {"query_ids": ids, "query_vectors": x},
                  "query_ids binary, query_vectors binary")
