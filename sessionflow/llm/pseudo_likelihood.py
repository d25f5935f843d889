"""Scores documents by how well each of their words can be told from the words on both sides.

Every distinct word of the corpus is counted in a table. The words are the leaves of a
binary tree: the 8,192 most frequent ones have a leaf of their own, rarer ones share one
with others, and their counts settle how likely each is there. At each fork, the
counts of both sides give the odds, and a small network that sees the two words before and
the two after the masked one shifts them. So the probabilities of all words add up to 1,
and a word's own is found in 14 steps. A document's score is the sum of the logarithms over all its words.

Every task trains a copy of the network on all words of the documents it reads, and the
copies are averaged. Scores therefore depend a little on how the input is split into tasks.

The word table grows with the corpus and stays in Spark. Only words that make up more than
1 / 2**20 of it, of which there are less than 2**20, are sent to the tasks. The others are
joined by word; none of them is frequent enough to make a hot key.

A null or empty text has no words and a score of 0, with no mean. Repeated rows are
scored once each, and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import hashed_words, kept_table, map_batches, small_batches

LEVELS = 14
OWN = 1 << (LEVELS - 1)
#: A word is sent to the tasks where its share of the corpus is above 1 / COMMON.
COMMON = 1 << 20
INPUTS, WIDTH, HIDDEN = 1 << 13, 8, 8
AROUND = (-2, -1, 1, 2)
#: The words of one learning step; steps grow as more words have been seen.
FIRST_STEP, LAST_STEP = 512, 8192
BLOCK = 1 << 14
SLICE_BYTES = 1 << 20
SHAPES = {"forks": (1 << LEVELS, HIDDEN), "words": (INPUTS + 1, WIDTH), "hidden": (len(AROUND) * WIDTH, HIDDEN),
          "hidden_at": (HIDDEN,)}


@dataclass
class Tree:
    """Where words stand: common words in order of their hash, and the odds of going right at each fork."""

    common: np.ndarray
    leaf: np.ndarray
    log_n: np.ndarray
    log_class: np.ndarray
    odds: np.ndarray

    def placed(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's leaf, the logarithm of its share there, and whether its count is still to be added to that."""
        code, distinct = pd.factorize(words)
        at = np.minimum(np.searchsorted(self.common, distinct), max(len(self.common) - 1, 0))
        known = self.common[at] == distinct if len(self.common) else np.zeros(len(distinct), dtype=bool)
        leaf = OWN + (distinct & (OWN - 1))
        leaf[known] = self.leaf[at[known]]
        share = -self.log_class[leaf]
        share[known] += self.log_n[at[known]]
        return leaf[code], share[code], ~known[code]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, given by its hash, occurs in the whole corpus."""
    def work(batch: pa.RecordBatch) -> dict:
        word, n = np.unique(text_words(batch.column(0).to_pylist())[0], return_counts=True)
        return {"word": word, "n": n}

    return map_batches(docs.select("text"), work, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_tree(counts: DataFrame, total: int) -> Tree:
    common = counts.filter(F.col("n") * COMMON > total).toPandas().sort_values(["n", "word"], ascending=[False, True])
    shared = counts.groupBy((F.col("word").bitwiseAND(OWN - 1)).alias("leaf")).agg(F.sum("n").alias("n")).toPandas()
    word, n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    leaf = np.where(np.arange(len(word)) < OWN, np.arange(len(word)), OWN + (word & (OWN - 1)))
    of_leaf = np.zeros(2 * OWN)
    of_leaf[OWN + shared["leaf"].to_numpy(np.int64)] = shared["n"]
    np.subtract.at(of_leaf, OWN + (word[:OWN] & (OWN - 1)), n[:OWN])
    of_leaf[:len(n[:OWN])] = n[:OWN]
    odds, below = np.zeros(1 << LEVELS), of_leaf
    for level in reversed(range(LEVELS)):
        left, right = below[::2], below[1::2]
        odds[1 << level:2 << level] = np.log((right + 0.01) / (left + 0.01))
        below = left + right
    order = np.argsort(word)
    return Tree(word[order], leaf[order], np.log(n[order]), np.log(np.maximum(of_leaf, 1)), odds.astype(np.float32))


def text_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, one text after the other, and the number of words in each text."""
    split = [(t or "").encode().lower().split() for t in texts]
    words = hashed_words([w for words in split for w in words])
    return words.view(np.int64), np.array([len(w) for w in split], dtype=np.int64)


def placed_words(docs: DataFrame, tree: Tree) -> DataFrame:
    """Per row: the leaves of its words as 16-bit numbers, the sum of what is known of their shares there,
    and the words whose counts are still to be added."""
    def work(batch: pa.RecordBatch) -> dict:
        words, sizes = text_words(batch.column(2).to_pylist())
        leaves, share, rare = tree.placed(words)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        upto = lambda values: np.concatenate([[0], np.cumsum(values)])[ends]
        return {"row": batch.column(0), "doc_id": batch.column(1), "n_words": sizes, "share": np.diff(upto(share)),
                "rare": pa.ListArray.from_arrays(pa.array(upto(rare), pa.int32()), pa.array(words[rare], pa.int64())),
                "leaves": [leaves[a:b].astype(np.uint16).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]}

    return map_batches(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), work,
                       "row bigint, doc_id bigint, n_words bigint, share double, rare array<bigint>, leaves binary")


def read_leaves(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of all words, one text after the other, and the number of words in each text."""
    held = column.to_pylist()
    return np.frombuffer(b"".join(held), dtype=np.uint16).astype(np.int64), np.array([len(b) // 2 for b in held], dtype=np.int64)


def neighbours(leaves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word, the inputs that stand around it; beyond its text's ends, a sign of their own."""
    half = INPUTS // 2
    owner = np.repeat(np.arange(len(sizes)), sizes)
    pad = max(AROUND)
    wide = np.pad(np.where(leaves < half, leaves, half + leaves % half), pad, constant_values=INPUTS)
    whose = np.pad(owner, pad, constant_values=-1)
    found = [np.where(whose[pad + i:len(whose) - pad + i] == owner, wide[pad + i:len(wide) - pad + i], INPUTS)
             for i in AROUND]
    return np.stack(found, axis=1)


def start() -> dict[str, np.ndarray]:
    """The same starting point for every copy, so that their average means something. The forks start at the counts' odds."""
    random = np.random.default_rng(7)
    net = {name: np.zeros(shape, dtype=np.float32) for name, shape in SHAPES.items()}
    net["words"] += random.normal(0, 0.5, SHAPES["words"])
    net["hidden"] += random.normal(0, 1 / np.sqrt(SHAPES["hidden"][0]), SHAPES["hidden"])
    return net


def seen_and_hidden(net: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    seen = net["words"].take(around.ravel(), axis=0).reshape(len(around), -1)
    return seen, np.tanh(seen @ net["hidden"] + net["hidden_at"])


def forks_passed(net: dict[str, np.ndarray], odds: np.ndarray, hidden: np.ndarray, leaves: np.ndarray) -> Iterator[tuple]:
    """Level by level: the forks there, which one leads to each leaf, what the network holds for it, and how
    strongly it speaks for the side on which the leaf does not lie."""
    for level in range(LEVELS):
        here = slice(1 << level, 2 << level)
        fork = leaves >> (LEVELS - level)
        left = 1 - 2 * ((leaves >> (LEVELS - 1 - level)) & 1).astype(np.float32)
        held = net["forks"][here].take(fork, axis=0)
        yield here, fork, held, left, left * (np.einsum("nh,nh->n", held, hidden) + odds[here].take(fork))


def log_chances(net: dict[str, np.ndarray], odds: np.ndarray, around: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """The logarithm of each leaf's probability between its neighbours."""
    log_p = np.zeros(len(leaves))
    for *_, against in forks_passed(net, odds, seen_and_hidden(net, around)[1], leaves):
        log_p -= np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))
    return log_p


def summed(places: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the sum of what ``columns`` hold for it, over the root of their number."""
    number = np.bincount(places, minlength=size)
    sums = [np.bincount(places, weights=column, minlength=size) for column in columns]
    return (np.stack(sums) / np.sqrt(np.maximum(number, 1))).astype(np.float32).T


def learn(net: dict[str, np.ndarray], odds: np.ndarray, around: np.ndarray, leaves: np.ndarray, rate: float) -> None:
    """One step down the slope of the log-probability of some words."""
    seen, hidden = seen_and_hidden(net, around)
    columns, back = hidden.T.copy(), np.zeros_like(hidden)
    for here, fork, held, left, against in forks_passed(net, odds, hidden, leaves):
        wrong = left / (1 + np.exp(-against))
        back += wrong[:, None] * held
        net["forks"][here] -= rate * summed(fork, wrong * columns, here.start)
    back *= 1 - hidden**2
    to_words = (back @ net["hidden"].T).reshape(-1, WIDTH)
    net["hidden"] -= rate * seen.T @ back / len(leaves)
    net["hidden_at"] -= rate * back.mean(axis=0)
    net["words"] -= rate * summed(around.ravel(), to_words.T.copy(), INPUTS + 1)


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
    return {name: part.reshape(shape).copy() for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]), strict=True)}


def packed(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([net[name].ravel() for name in SHAPES])


def trained(placed: DataFrame, odds: np.ndarray, flat: np.ndarray, rate: float) -> np.ndarray:
    """The average of all tasks' copies after each has learned every word of its own documents.

    Copies travel as blocks of what they changed, and are added up in two steps, so that no task holds many.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, seen = unpacked(flat), 0
        for whole in batches:
            for batch in small_batches(whole, SLICE_BYTES):
                leaves, sizes = read_leaves(batch.column(0))
                around = neighbours(leaves, sizes)
                at = 0
                while at < len(leaves):
                    step = slice(at, at + min(max(seen // 16, FIRST_STEP), LAST_STEP))
                    learn(net, odds, around[step], leaves[step], rate)
                    seen += len(leaves[step])
                    at = step.stop
        if seen:
            change = packed(net) - flat
            blocks = [change[at:at + BLOCK] for at in range(0, len(change), BLOCK)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(len(blocks)), pa.int32()), "seen": pa.array([seen] * len(blocks), pa.int64()),
                "change": pa.array([b.tobytes() for b in blocks], pa.binary())})

    def averaged(copies: pa.Table) -> pa.Table:
        seen = copies["seen"].to_numpy()
        total = sum(np.frombuffer(c.as_py(), dtype=np.float32) * (n / seen.sum()) for c, n in zip(copies["change"], seen, strict=True))
        return pa.table({"block": copies["block"][:1], "seen": pa.array([seen.sum()], pa.int64()),
                         "change": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "block int, seen bigint, change binary"
    copies = placed.select("leaves").mapInArrow(run, schema).withColumn("part", F.spark_partition_id() % 1000)
    some = copies.groupBy("block", "part").applyInArrow(lambda t: averaged(t.drop_columns("part")), schema)
    change = {r.block: np.frombuffer(r.change, dtype=np.float32)
              for r in some.groupBy("block").applyInArrow(averaged, schema).collect()}
    return flat + np.concatenate([change[b] for b in sorted(change)]) if change else flat


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 1,
                      rate: float = 0.1) -> DataFrame:
    """Per document: doc_id, n_words, log_likelihood (natural log, summed) and its mean per word.

    In each of the ``rounds``, the network learns every word of every document once.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = kept_table(word_counts(docs), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    tree = word_tree(counts, total)
    placed = kept_table(placed_words(docs, tree), "placed-words")
    odds, flat = tree.odds, packed(start())
    for turn in range(rounds):
        flat = trained(placed, odds, flat, rate / (1 + turn))
    net = unpacked(flat)

    def work(batch: pa.RecordBatch) -> dict:
        leaves, sizes = read_leaves(batch.column(4))
        around = neighbours(leaves, sizes)
        log_p = [log_chances(net, odds, around[at:at + LAST_STEP], leaves[at:at + LAST_STEP])
                 for at in range(0, len(leaves), LAST_STEP)]
        upto = np.concatenate([[0], np.cumsum(np.concatenate([[], *log_p]))])[np.concatenate([[0], np.cumsum(sizes)])]
        return {"row": batch.column(0), "doc_id": batch.column(1), "n_words": batch.column(2),
                "log_p": np.diff(upto) + batch.column(3).to_numpy()}

    scored = map_batches(placed.select("row", "doc_id", "n_words", "share", "leaves"), work,
                         "row bigint, doc_id bigint, n_words bigint, log_p double", SLICE_BYTES)
    rare = (placed.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") * COMMON <= total), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("log_n")))
    score = F.col("log_p") + F.coalesce("log_n", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", score.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean"))
