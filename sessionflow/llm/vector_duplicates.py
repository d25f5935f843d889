"""Groups vectors that point in nearly the same direction, within one label.

Random hyperplanes cut space in several tables; in each table the signs of a vector
form its key. Only vectors of equal label and equal key in some table are compared, by
their exact cosine. The number of signs grows with the largest label, so that chance
meetings stay rare at every size, and the number of tables follows from it: a pair just
at the threshold misses all tables once in a million times.

Equal vectors enter the search once. A crowded key is cut into blocks that meet each
other in separate cells, and each cell is one matrix product: it returns every member's
number of links and the group it belongs to, never the pairs themselves. A pair that
shares a key in several tables is counted in the first of them only.

Defined results: vectors that are null, empty, all zero or hold a null or non-finite
component, and rows without a label or an id, link with nothing and form a group of their
own. Vectors of different lengths are never compared. Repeated rows count as equal
vectors; rows that share an id are one vertex of the graph. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import kept_table, map_batches
from sessionflow.llm.graph import components
from sessionflow.llm.vector_blocks import usable

#: Members of one key that meet each other in one matrix product; two blocks of them form the largest cell.
BLOCK_ROWS = 1024
#: How often a pair exactly at the threshold may share no key at all.
MISSED = 1e-6
BUCKET = ["label", "dim", "place", "key"]


def table_shape(largest: int, threshold: float) -> tuple[int, int]:
    """(signs in a key, tables) for labels of up to ``largest`` vectors."""
    signs = min(60, max(8, math.ceil(math.log2(max(2, largest))) + 4))
    agree = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def sign_keys(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """Each vector's key in each table."""
    planes = np.random.default_rng(2).standard_normal((vectors.shape[1], tables * signs))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    keys = np.zeros((len(vectors), tables), dtype=np.int64)
    for i in range(signs):
        keys = keys * 2 + above[:, :, i]
    return keys


def signed(vectors: DataFrame, signs: int, tables: int) -> DataFrame:
    """``vectors`` (vec_id, label, vec) with a digest of each usable vector, its keys, and both packed as bytes."""

    def work(batch: pa.RecordBatch) -> dict:
        given = batch.column("vec")
        rows = np.flatnonzero(given.is_valid().to_numpy(zero_copy_only=False))
        lengths = np.array([len(given[i]) for i in rows], dtype=np.int64)
        digest, keys, packed = ([None] * batch.num_rows for _ in range(3))
        for dim in np.unique(lengths):
            own = rows[lengths == dim]
            matrix = given.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim) + 0.0
            for i, vector, key in zip(own, matrix, sign_keys(matrix, signs, tables), strict=True):
                data = vector.tobytes()
                digest[i], keys[i], packed[i] = blake2b(data, digest_size=16).digest(), key, data + key.tobytes()
        return {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "dim": batch.column("dim"),
                "digest": digest, "keys": keys, "packed": packed}

    label = vectors.schema["label"].dataType.simpleString()
    return map_batches(vectors, work, f"vec_id bigint, label {label}, dim int, digest binary, "
                                      "keys array<bigint>, packed binary")


def linked_in_cell(members: list[dict], dim: int, place: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, links, group) of the members of one cell that have links first found in table ``place``."""
    ids = np.array([m["id"] for m in members])
    copies = np.array([m["copies"] for m in members])
    block = np.array([m["block"] for m in members])
    raw = np.frombuffer(b"".join(m["packed"] for m in members), dtype=np.int64).reshape(len(members), -1)
    vectors = np.ascontiguousarray(raw[:, :dim]).view(np.float64)
    length = np.sqrt((vectors**2).sum(axis=1))
    linked = vectors @ vectors.T >= threshold * (length[:, None] * length)
    np.fill_diagonal(linked, False)
    if block.min() < block.max():  # members of one block meet in a cell of their own
        linked &= block[:, None] != block
    for earlier in range(place if linked.any() else 0):
        key = raw[:, dim + earlier]
        linked &= key[:, None] != key
    links = linked @ copies
    rows = np.flatnonzero(links)
    linked, group = linked[np.ix_(rows, rows)], np.arange(len(rows))
    while len(rows):
        nearer = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == group).all():
            break
        group = nearer
    return ids[rows], links[rows], ids[rows][group]


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: vec_id, n_links (other vectors of its label with a cosine of at least ``threshold``),
    component_id (the smallest vec_id reachable by links, itself included) and kept (whether it is that one)."""
    vec = F.col(vector_col).cast("array<double>")
    part = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(vec) & F.exists(vec, lambda x: x != 0)
    clean = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                           F.size(vec).alias("dim"), F.when(part, vec).alias("vec"))
    largest = clean.filter("vec is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    rows = kept_table(signed(clean, *table_shape(largest, threshold)), "signed-vectors")

    same = ["label", "digest"]
    classes = kept_table(rows.filter("digest is not null").groupBy(*same, "dim").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first(F.struct("keys", "packed")).alias("own"))
        .select(*same, "dim", "id", "copies", "own.*"), "distinct-vectors")
    entries = classes.select(*same, "dim", F.posexplode("keys").alias("place", "key"))
    shared = entries.groupBy(*BUCKET).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    placed = (entries.join(shared, BUCKET).withColumn("block", F.pmod(F.xxhash64("digest"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
              .join(classes.select(*same, "id", "copies", "packed"), same))
    cells = (placed.groupBy(*BUCKET, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("id", "copies", "block", "packed")).alias("members")))

    def work(batch: pa.RecordBatch) -> dict:
        found = [linked_in_cell(members.as_py(), dim.as_py(), place.as_py(), threshold)
                 for dim, place, members in zip(*batch.columns, strict=True)]
        return {name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("id", "links", "near"))}

    found = kept_table(map_batches(cells.select("dim", "place", "members"), work, "id bigint, links bigint, near bigint"),
                       "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    component = F.coalesce("root", "id", "vec_id")
    return (rows.select("vec_id", *same).join(classes.select(*same, "id", "copies"), same, "left")
            .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
