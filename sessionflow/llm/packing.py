"""Packs documents into as few sequences of fixed length as best-fit can.

Best-fit runs in rounds on sorted sizes. Documents and gaps are held by size, so all
pieces of one length are a single run however many there are: a Spark aggregate counts
them, and there are never more sizes than a sequence has tokens. Each round takes the
longest run left, finds its successor among the gaps (the smallest gap that holds it),
settles by rank which piece takes which gap, and updates the gaps. The resulting plan
says, for each range of ranks, in which sequences it goes; its size depends on the
sequence length alone. The pieces themselves are numbered and placed where they lie.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import kept_table, map_batches, tokenizer_file
from sessionflow.llm.word_tokenizer import text_ids

LENGTH = 2048
#: Parts in which the pieces of one length are numbered, so that a common length is no single group.
PARTS = 64
#: The ids and pieces of a text take many times its size; so much text is worked on at once.
SLICE_BYTES = 1 << 20


def token_pieces(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, separator: int = 0,
                 with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text",
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """Each document's ids and a ``separator``, cut only where longer than ``length``:
    doc_id, piece, start, length, ids_crc32 and, if asked for, ids (little-endian 32-bit numbers).
    Every piece also has its document's ``carried`` columns.

    A null or empty text gives one piece that holds the separator alone.
    """
    end = np.array([separator], dtype="<u4").tobytes()

    def work(batch: pa.RecordBatch) -> dict:
        rows, of = [], []
        for row, (doc, ids) in enumerate(zip(batch.column(0).to_pylist(), text_ids(batch.column(1).to_pylist(), vocabulary),
                                             strict=True)):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                of.append(row)
        return (dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "ids"), zip(*rows), strict=True))
                | {name: batch.column(2 + i).take(pa.array(of)) for i, name in enumerate(carried)})

    own = docs.select(id_col, text_col, *carried)
    return map_batches(own, work, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
                       + ", ids binary" * with_ids + "".join(f", `{name}` {kind}" for name, kind in own.dtypes[2:]), SLICE_BYTES)


def best_fit(counts: np.ndarray) -> np.ndarray:
    """The plan for ``counts[n]`` pieces of each length n up to the sequence length.

    Rows of (length, first rank, first sequence, offset): pieces from that rank on go to
    consecutive sequences from that one on, each at that offset, up to the next row's rank.
    """
    most = len(counts) - 1
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]  # by size: (first sequence, how many)
    plan, opened = [], 0
    for length in range(most, 0, -1):
        left, rank, size = int(counts[length]), 0, length
        while left:
            while size <= most and not gaps[size]:
                size += 1
            if size > most:
                each = most // length
                needed = -(-left // each)
                gaps[most].append((opened, needed))
                opened, size = opened + needed, most
            first, there = gaps[size].pop()
            each = min(size // length, left)
            taken = min(there, left // each)
            for i in range(each):
                plan.append((length, rank, first, most - size + i * length))
                rank += taken
            left -= each * taken
            if there > taken:
                gaps[size].append((first + taken, there - taken))
            if size > each * length:
                gaps[size - each * length].append((first, taken))
                size = min(size, max(length, size - each * length))
    return np.array(plan, dtype=np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with sequence_id and offset, the place in that sequence."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).alias("part")
    counted = kept_table(pieces.groupBy("length", part).count(), "piece-lengths")
    counts = np.zeros(length + 1, dtype=np.int64)
    for row in counted.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row per length at most
        counts[row["length"]] = row["n"]
    plan = best_fit(counts)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counted.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("part", part).withColumn("rank", F.row_number().over(inside) - 1)
              .join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("rank")).drop("part", "first"))
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0] << 44 | plan[:, 1]

    @F.pandas_udf("bigint")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        """Where a piece begins if all sequences stand one after the other. Its ids needn't go to Python for that."""
        row = plan[np.searchsorted(starts, sizes.to_numpy() << 44 | ranks.to_numpy(), side="right") - 1]
        return pd.Series((row[:, 2] + ranks.to_numpy() - row[:, 1]) * length + row[:, 3])

    return (ranked.withColumn("rank", place("length", "rank"))
            .withColumns({"sequence_id": F.expr(f"rank div {length}"), "offset": F.col("rank") % length}).drop("rank"))


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer: str = "word_bpe_49k.json",
                   tokenizer_dir: str | None = None, with_ids: bool = False,
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """All documents in sequences of at most ``length`` tokens: one row per piece with its place."""
    vocabulary = tokenizer_file(tokenizer, tokenizer_dir)
    return packed(kept_table(token_pieces(docs, vocabulary, length, with_ids=with_ids, carried=carried), "pieces"), length)
