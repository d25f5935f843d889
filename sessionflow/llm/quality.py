"""Judges documents by their own text and by the site they come from.

A logistic classifier over the words and the shape of a text gives each document's own
evidence. The evidence is then summed by host and by path. A site's rate is drawn toward
the rate of the level above it, and the fewer documents a site has the more so; how
strongly is estimated from how much sites differ. The final odds are the document's own,
shifted by how its path differs from the whole corpus.

The classifier is fitted on at most ``FIT_ROWS`` labelled documents, chosen by a hash of
their ids. Everything else covers all documents.

A null text counts as an empty one, a null host or path as a site of its own. With no
labels, or labels of one kind only, a classifier has no say; with neither, all documents pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import hashed_words, kept_table, map_batches

FIT_ROWS = 10_000
#: The words of a text take many times its size; so much text is worked on at once.
SLICE_BYTES = 1 << 20
WORD_SLOTS = 1 << 16
#: Edges of the ranges into which each measure of a text's shape is put.
RANGES = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
MEASURES = 7
SLOTS = WORD_SLOTS + MEASURES * (len(RANGES) + 1)

#: Kinds of bytes: 0 other, 1 white space, 2 small letter, 3 capital, 4 digit, 5 sign.
KIND = np.zeros(256, dtype=np.int64)
KIND[[9, 10, 11, 12, 13, 32]] = 1
KIND[33:127] = 5
KIND[97:123], KIND[65:91], KIND[48:58] = 2, 3, 4


def features(texts: list[str | None]) -> list[np.ndarray]:
    """The slots set for each text: one per distinct word and one per measure of its shape."""
    raw = [(t or "").encode() for t in texts]
    split = [t.lower().split() for t in raw]
    slots = (hashed_words([w for words in split for w in words]) % np.uint64(WORD_SLOTS)).astype(np.int32)
    found, at = [], 0
    for text, words in zip(raw, split, strict=True):
        own, count = np.unique(slots[at:at + len(words)], return_counts=True)
        at += len(words)
        kinds = np.bincount(KIND[np.frombuffer(text, dtype=np.uint8)], minlength=6)
        letters = max(1, kinds[2] + kinds[3] + kinds[0])
        n = max(1, len(words))
        lines = text.split(b"\n")
        shape = np.array([kinds[3] / letters, kinds[4] / max(1, len(text)), kinds[5] / max(1, len(text)),
                          len(own) / n, count.max(initial=0) / n, len(set(lines)) / len(lines), min(1.0, n / 1000)])
        bins = WORD_SLOTS + np.arange(MEASURES) * (len(RANGES) + 1) + np.searchsorted(RANGES, shape, side="right")
        found.append(np.concatenate([own, bins]).astype(np.int32))
    return found


def fitted(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 80, ridge: float = 2e-4) -> np.ndarray:
    """Weights of a logistic classifier, the last one its constant; all 0 if only one kind of label is there.

    Each slot counts by how surely its frequency differs between both labels, so that one
    telling word is not lost among hundreds of others.
    """
    weights = np.zeros(SLOTS + 1)
    if len(rows) == 0 or labels.min() == labels.max():
        return weights
    slots, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    with_label = np.bincount(slots, weights=np.repeat(labels, sizes), minlength=SLOTS) + 1
    without = np.bincount(slots, minlength=SLOTS) + 2 - with_label
    ratio = np.log(with_label / (labels.sum() + 2)) - np.log(without / ((1 - labels).sum() + 2))
    sure = np.maximum(0, np.abs(ratio) - np.sqrt(1 / with_label + 1 / without))
    scale = np.append(np.sign(ratio) * sure, 1.0)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        current = weights * scale
        z = np.add.reduceat(current[slots], starts) + current[-1]
        miss = balance * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(rows)
        slope = np.append(np.bincount(slots, weights=np.repeat(miss, sizes), minlength=SLOTS), miss.sum())
        slope = slope * scale + ridge * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-7)
    return weights * scale


def fit(docs: DataFrame, labels: DataFrame, label_cols: list[str], rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """Weights for each label column, from at most ``rows`` labelled documents."""
    known = labels.select("doc_id", *label_cols).dropna().dropDuplicates(["doc_id"])
    chosen = kept_table(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "fit-labels")

    def work(batch: pa.RecordBatch) -> dict:
        found = features(batch.column(0).to_pylist())
        return {"slots": [f.tobytes() for f in found], **{c: batch.column(1 + i) for i, c in enumerate(label_cols)}}

    joined = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "text", *[F.col(c).cast("int").alias(c) for c in label_cols])
    table = map_batches(joined, work, "slots binary, " + ", ".join(f"{c} int" for c in label_cols), SLICE_BYTES).toPandas()
    slots = [np.frombuffer(s, dtype=np.int32) for s in table["slots"]]
    return {c: fitted(slots, table[c].to_numpy()) for c in label_cols}


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk(sites: DataFrame, prior: Column, strength: Column) -> Column:
    """A site's rate drawn toward ``prior`` as if that had been seen on ``strength`` documents more."""
    return (F.col("total") + strength * prior) / (F.col("n") + strength)


def site_rates(scored: DataFrame, evidence: str) -> DataFrame:
    """(host, path, shift): how the log-odds of ``evidence`` on each path differ from those of the corpus."""
    paths = kept_table(scored.groupBy("host", "path").agg(F.sum(evidence).alias("total"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

    def spread(level: DataFrame) -> DataFrame:
        """The corpus rate, and the strength that fits how much sites of this level differ beyond chance."""
        mean = level.agg(((F.sum("total") + 1) / (F.sum("n") + 2)).alias("rate"))
        rate, chance = F.col("rate"), F.col("rate") * (1 - F.col("rate"))
        between = F.sum(F.col("n") * (F.col("total") / F.col("n") - rate) ** 2 - chance) / F.sum("n")
        return (level.crossJoin(F.broadcast(mean)).groupBy("rate").agg(between.alias("between"))
                .select("rate", F.greatest(F.lit(20.0), F.least(F.lit(1e4), chance / F.greatest("between", F.lit(1e-9))))
                        .alias("strength")))

    of_hosts, of_paths = F.broadcast(spread(hosts)), F.broadcast(spread(paths).select(F.col("strength").alias("path_strength")))
    hosts = hosts.crossJoin(of_hosts).select("host", "rate", shrunk(hosts, F.col("rate"), F.col("strength")).alias("host_rate"))
    return (paths.join(hosts, "host").crossJoin(of_paths)
            .select("host", "path", (log_odds(shrunk(paths, F.col("host_rate"), F.col("path_strength")))
                                     - log_odds(F.col("rate"))).alias("shift")))


def judge(docs: DataFrame, labels: DataFrame, good: str = "quality", bad: str = "toxic",
          host_col: str = "source", path_col: str = "lang", rows: int = FIT_ROWS,
          id_col: str = "doc_id") -> DataFrame:
    """Per document: doc_id, p_good, p_bad and kept: whether it is more likely good than not, and not bad.

    ``labels`` has doc_id and two columns of 0 and 1. Repeated rows are judged once each; an ``id_col``
    of their own, returned as doc_id, tells them apart.
    """
    weights = fit(docs, labels, [good, bad], rows)

    def work(batch: pa.RecordBatch) -> dict:
        found = features(batch.column(3).to_pylist())
        slots, starts = np.concatenate(found), np.cumsum([0, *map(len, found)])[:-1]
        own = {n: np.clip(np.add.reduceat(w[slots], starts) + w[-1], -12, 12)
               for n, w in (("good", weights[good]), ("bad", weights[bad]))}
        return {"doc_id": batch.column(0), "host": batch.column(1), "path": batch.column(2), **own}

    site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    scored = kept_table(map_batches(docs.select(id_col, site(host_col).alias("host"), site(path_col).alias("path"), "text"),
                                    work, "doc_id bigint, host string, path string, good double, bad double", SLICE_BYTES), "scores")
    chance = lambda z: 1 / (1 + F.exp(-z))
    rated = scored.withColumns({"p_good": chance(F.col("good")), "p_bad": chance(F.col("bad"))})
    judged = (scored.join(site_rates(rated, "p_good").withColumnRenamed("shift", "good_shift"), ["host", "path"])
              .join(site_rates(rated, "p_bad").withColumnRenamed("shift", "bad_shift"), ["host", "path"]))
    p_good, p_bad = chance(F.col("good") + F.col("good_shift")), chance(F.col("bad") + F.col("bad_shift"))
    # Without labels of both kinds a classifier is all zeros and has no say.
    kept = F.lit(True)
    if weights[good].any():
        kept &= p_good >= 0.5
    if weights[bad].any():
        kept &= p_bad < 0.5
    return judged.select("doc_id", p_good.alias("p_good"), p_bad.alias("p_bad"), kept.alias("kept"))
