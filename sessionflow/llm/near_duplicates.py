"""Groups documents whose sets of word shingles are nearly equal.

A document's set holds its distinct runs of five words. A sketch of exponentially
spaced, truncated minima stands for each set. Sketches are cut into bands; documents
that agree on a whole band are compared: first by the likelihood of their similarity
given both sketches, then, if that leaves it open, on their full sets. Only the full
sets decide.

Documents with equal sets form one class and enter the search once. In a small
bucket all members are compared. In a larger one each member is compared with the
bucket's most central member, the one that shares most with others overall, and where
members stay apart, with further ones, until a round finds no new link. This joins large
groups of copies at a cost in proportion to their rows. Members of a bucket that are
still in different groups then go through an exact filter on their rarest shingles, so no pair
that could join two groups stays untried, and look-alikes below the threshold bring no pairs.

Defined results: a null or empty text has an empty set and is linked with nothing;
with fewer than five words the whole sequence is the only shingle; repeated rows with
one id count once per row; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import hashed_words, kept_table, map_batches, mixed
from sessionflow.llm.graph import components, extended

WORDS = 5
REGISTERS = 252
BASE = 1.02
TOP = 2047
#: Buckets up to this size have all their pairs compared.
SMALL = 8
#: Shingling takes many times a text's size; so much text is worked on at once.
SLICE_BYTES = 1 << 20
#: A pair is dropped unread only if its sketches are exp(16) times likelier under some lower similarity.
DOUBT = 16.0


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, one text after the other, and each set's size."""
    split = [t.encode().lower().split() if t else [] for t in texts]
    hashes = hashed_words([w for words in split for w in words])
    sets, at = [], 0
    for words in split:
        h = hashes[at:at + len(words)]
        at += len(words)
        n = max(1, len(h) - WORDS + 1) if len(h) else 0
        if n:
            run = np.full(n, min(len(h), WORDS), dtype=np.uint64)
            for i in range(min(len(h), WORDS)):
                run = mixed(run + h[i:i + n])
            sets.append(np.unique(run))
        else:
            sets.append(h[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes


def sketched(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of registers for each set.

    Every shingle emits points in rising order, each at a register drawn from the
    shingle's own hash; a register keeps its smallest point. A shingle stops once its
    next point lies above all registers of its set. The minima are stored on a
    logarithmic scale, cut off at both ends; two sketches merge by their maximum.
    """
    least = np.full(len(sizes) * REGISTERS, np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    state, point = shingles.copy(), np.zeros(len(shingles))
    step = 0
    while len(owner):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        point -= np.log(((state >> np.uint64(12)).astype(np.float64) + 1) * 2.0**-52)
        np.minimum.at(least, owner * REGISTERS + (mixed(state) % np.uint64(REGISTERS)).astype(np.int64), point)
        step += 1
        if step < 8 or step % 16 == 0:
            active = np.unique(owner)
            highest = np.zeros(len(sizes))
            highest[active] = least.reshape(-1, REGISTERS)[active].max(axis=1)
            more = point < highest[owner]
            owner, state, point = owner[more], state[more], point[more]
    with np.errstate(divide="ignore"):
        value = np.floor((14 - np.log(least)) / np.log(BASE))
    return np.clip(value, 0, TOP).astype(np.uint16).reshape(-1, REGISTERS)


def band_width(percent: int) -> int:
    """Registers in a band, so few that a pair of that similarity misses all bands once in 100,000 times at most."""
    return next((n for n in range(7, 1, -1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= 1e-5), 1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    bands = REGISTERS // width
    parts = registers[:, :bands * width].reshape(len(registers), bands, width).astype(np.uint64)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(registers), 1))
    for i in range(width):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def sketch(docs: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of its set, registers and keys of bands fit for ``percent``."""
    width = band_width(percent)

    def work(batch: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_sets(batch.column(1).to_pylist())
        registers = sketched(shingles, sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        digests = []
        for salt in (1, 2):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles * np.uint64(2) + np.uint64(salt)))])
            digests.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
        return {"doc_id": batch.column(0), "n_shingles": sizes, "set_1": digests[0], "set_2": digests[1],
                "registers": [r.tobytes() if n else None for r, n in zip(registers, sizes, strict=True)],
                "bands": [k if n else None for k, n in zip(band_keys(registers, width), sizes, strict=True)]}

    return map_batches(docs.select(id_col, text_col), work,
                       "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, "
                       "registers binary, bands array<bigint>", SLICE_BYTES)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether a similarity of at least ``percent`` is compatible with each pair of sketches.

    The joint likelihood of two sketches depends on how many registers of one are
    above, below and equal to the other's, and on the known sizes of both sets.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    j = np.concatenate([np.arange(0, percent), np.linspace(percent, 100, 16)]) / 100 * np.ones_like(u)
    j = np.minimum(j, most)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = exceeds(u - v * j), exceeds(v - u * j)
    fit = (above[:, None] * np.log(up) + below[:, None] * np.log(down)
           + (REGISTERS - above - below)[:, None] * np.log(np.clip(1 - up - down, 1e-9, 1)))
    possible = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    return possible & (fit[:, percent:].max(axis=1) >= fit.max(axis=1) - DOUBT)


def confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets overlap by at least ``percent`` of their union."""
    side = sketches.select("doc_id", "n_shingles", "registers")
    both = (pairs.join(side.toDF("a", "size_a", "sketch_a"), "a")
            .join(side.toDF("b", "size_b", "sketch_b"), "b")
            .filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))

    def judge(batch: pa.RecordBatch) -> dict:
        rows = lambda i: np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        size = lambda i: batch.column(i).to_numpy(zero_copy_only=False)
        keep = pa.array(plausible(rows(2), rows(3), size(4), size(5), percent))
        return {"a": batch.column(0).filter(keep), "b": batch.column(1).filter(keep)}

    likely = kept_table(map_batches(both.select("a", "b", "sketch_a", "sketch_b", "size_a", "size_b"),
                                    judge, "a bigint, b bigint"), "likely-pairs")
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def compare(batch: pa.RecordBatch) -> dict:
        firsts, seconds = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        known: dict[str, np.ndarray] = {}
        different = list(dict.fromkeys([*firsts, *seconds]))
        shingles, sizes = shingle_sets(different)
        for text, end, size in zip(different, np.cumsum(sizes), sizes, strict=True):
            known[text] = shingles[end - size:end]
        keep = []
        for x, y in zip(firsts, seconds, strict=True):
            x, y = known[x], known[y]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        keep = pa.array(keep)
        return {"a": batch.column(0).filter(keep), "b": batch.column(1).filter(keep)}

    with_texts = (likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return kept_table(map_batches(with_texts.select("a", "b", "text_a", "text_b"), compare, "a bigint, b bigint", SLICE_BYTES),
                      "links")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter("a < b").distinct())


def pairs_apart(crowded: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of ``crowded`` (doc_id, root) in different groups that can still be linked.

    The shingles of a document are ordered from rare to common. Two sets of that similarity
    share a shingle among the first few of each, fewer for the smaller set. What a
    group of look-alikes has in common stands behind what sets its members apart, so it brings no pairs.
    """
    members = kept_table(crowded.select("doc_id", "root").distinct(), "apart")

    def listed(batch: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_sets(batch.column(2).to_pylist())
        of = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
        return {"doc_id": batch.column(0).take(of), "root": batch.column(1).take(of), "n": np.repeat(sizes, sizes),
                "shingle": shingles.view(np.int64)}

    texts = docs.join(members, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "root", "text")
    shingles = kept_table(map_batches(texts, listed, "doc_id bigint, root bigint, n bigint, shingle bigint",
                                      SLICE_BYTES), "shingles")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("held")).filter("held > 1")
    own = Window.partitionBy("doc_id")
    # Shingles of one document alone are the rarest and need no row.
    place = (F.col("n") - F.count("*").over(own)
             + F.row_number().over(own.orderBy("held", "shingle")))
    ranked = shingles.join(common, "shingle").withColumn("place", place)
    first = ranked.filter(f"place <= n - ceil({percent} * n / 100) + 1")
    meeting = first.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    first = kept_table(first.join(meeting.select("shingle"), "shingle", "left_semi"), "rare-shingles")
    larger = first.select("shingle", F.col("doc_id").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"),
                          (F.col("n") - F.col("place")).alias("after_a"))
    smaller = (first.filter(f"place <= n - ceil({2 * percent} * n / {100 + percent}) + 1")
               .select("shingle", F.col("doc_id").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"),
                       (F.col("n") - F.col("place")).alias("after_b")))
    # If this is the first shingle that two sets share, what follows it in both bounds their overlap.
    enough = f"{100 + percent} * (1 + least(after_a, after_b)) >= {percent} * (n_a + n_b)"
    return (larger.join(smaller, "shingle").filter(f"root_a <> root_b and n_b <= n_a and {enough}").select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id linked to it, directly or
    through others, itself included) and kept (whether it is that document)."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = kept_table(sketch(docs, percent), "sketches")
    digest = ["set_1", "set_2", "n_shingles"]
    classes = kept_table(sketches.filter("n_shingles > 0").groupBy(*digest)
                         .agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    entries = firsts.select("doc_id", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    shared = kept_table(entries.join(sizes, "band"), "shared-bands")
    central = shared.groupBy("doc_id").agg(F.sum(F.log2("members")).alias("weight"))
    small = F.when(F.col("members") <= SMALL, F.col("doc_id"))
    heads = (shared.join(central, "doc_id").groupBy("band")
             .agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("b"), F.sort_array(F.collect_list(small)).alias("all")))
    to_head = shared.join(heads, "band").select(F.col("doc_id").alias("a"), "b")
    few = (heads.select("all").distinct().select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")))
    tried = kept_table(ordered_pairs(to_head.union(few)), "pairs")
    links = confirmed(tried, sketches, docs, percent)

    roots, turn = components(links), 0
    crowded = shared.filter(F.col("members") > SMALL)
    while True:
        turn += 1
        placed = (crowded.select("band", "doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")))
        drawn = F.xxhash64("doc_id", "band", F.lit(turn))
        others = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.min_by(F.struct("doc_id", "root"), drawn).alias("other"))
                  .filter("low < high").select("band", "other"))
        # Groups only grow, so buckets that lie in one group are left out from here on.
        crowded = kept_table(placed.join(others, "band"), "crowded-bands")
        apart = (crowded.filter(F.col("root") != F.col("other.root"))
                 .select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b")))
        fresh = kept_table(ordered_pairs(apart).join(tried, ["a", "b"], "left_anti"), "pairs")
        new = confirmed(fresh, sketches, docs, percent)
        tried = tried.union(fresh)
        if new.isEmpty():
            break
        roots = extended(roots, new)

    rest = kept_table(ordered_pairs(pairs_apart(crowded, docs, percent)).join(tried, ["a", "b"], "left_anti"), "pairs")
    new = confirmed(rest, sketches, docs, percent)
    if not new.isEmpty():
        roots = extended(roots, new)

    members = (sketches.select("doc_id", *digest).join(classes, digest, "left")
               .join(roots.withColumnRenamed("node", "first"), "first", "left"))
    component = F.coalesce("root", "first", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          (F.col("doc_id") == component).alias("kept"))
