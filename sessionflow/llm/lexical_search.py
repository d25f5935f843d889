"""Ranked search of whole texts: the documents whose words speak most for each item.

A document's score is the sum of the impacts of the item's terms in it, all whole numbers.
Documents are dealt into shards of bounded size. A shard holds one posting list per
term, in order of doc_id, with a sparse table that gives the largest impact of any range
at once. The sum of these maxima over an item's terms bounds every document of an
interval. The search opens the intervals with the highest bounds first, scores the document with
the largest single impact in each and goes on with the two parts beside it, until no
interval left can reach the item's ``k`` best.

Defined results: a null text, or one without terms, is no document of the corpus. Repeated rows
are documents of their own. Documents without an id count in the statistics, but are not
returned. Rows with one item id form one item, rows without one are not asked. An item without terms, or whose terms no
document holds, has no result; empty tables give an empty one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import kept_table, map_batches

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
SHARD_POSTINGS = 1 << 19
BLOCK_ITEMS = 1024
#: Intervals opened at once, so that numpy works on long arrays.
OPENED = 512


def term_counts(texts: DataFrame) -> DataFrame:
    """``texts`` (row, id, text) as row, id, n (terms in the text), term, tf. One more row per text has the
    empty term, which no text holds, and n as its tf."""

    def work(batch: pa.RecordBatch) -> dict:
        terms: list[bytes] = []
        tfs: list[int] = []
        sizes, lengths = [], []
        for text in batch.column(2).to_pylist():
            words = text.encode().translate(TERM_BYTES).split() if text else []
            counts = Counter(words)
            if words:
                counts[b""] = len(words)
            terms += counts.keys()
            tfs += counts.values()
            sizes.append(len(counts))
            lengths.append(len(words))
        of = np.repeat(np.arange(batch.num_rows), sizes)
        return {"row": batch.column(0).take(pa.array(of)), "id": batch.column(1).take(pa.array(of)),
                "n": np.repeat(np.array(lengths, dtype=np.int64), sizes),
                "term": pa.array(terms, pa.binary()).cast(pa.string()), "tf": np.array(tfs, dtype=np.int64)}

    return map_batches(texts, work, "row bigint, id bigint, n bigint, term string, tf bigint")


class Shard:
    """Posting lists of one shard, one after the other, under one sparse table of the places of range maxima."""

    def __init__(self, row: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((row, doc))
        row, doc = row[order], doc[order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (doc[1:] != doc[:-1])])
        self.docs = doc[new]
        at = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(row)]))
        listed = np.lexsort((at, term[order]))
        self.at, self.impact = at[listed], impact[order][listed]
        self.keys = term[order][listed] * len(new) + self.at
        longest = int(np.bincount(term).max())
        levels = [np.arange(len(at), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            a, b = levels[-1], np.r_[levels[-1][1 << k:], levels[-1][-(1 << k):]][:len(at)]
            levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.peaks = np.stack(levels)

    def bounds(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ranges, one range per term: the sum of their maxima, and the document of the largest."""
        filled = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        first = np.where(filled, start, 0)
        a, b = self.peaks[level, first], self.peaks[level, np.where(filled, end - (1 << level), 0)]
        peak = np.where(self.impact[a] >= self.impact[b], a, b)
        most = np.where(filled, self.impact[peak], 0)
        return most.sum(axis=1), self.at[peak[np.arange(len(peak)), most.argmax(axis=1)]]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest scores above 0 and their documents, ties to the smaller doc_id."""
        scores, found = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        start = np.searchsorted(self.keys, terms * len(self.docs))[None, :]
        end = np.searchsorted(self.keys, (terms + 1) * len(self.docs))[None, :]
        bound, split = self.bounds(start, end)
        opened = 1
        while True:
            least = scores[k - 1] if len(scores) >= k else 1
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return scores, self.docs[found]
            if len(open_) > opened:
                open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:opened], open_[opened:]
            target = terms * len(self.docs) + split[now][:, None]
            middle = np.searchsorted(self.keys, target)
            held = self.keys[np.minimum(middle, len(self.keys) - 1)] == target
            score = np.where(held, self.impact[np.minimum(middle, len(self.keys) - 1)], 0).sum(axis=1)
            scores, found = np.r_[scores, score], np.r_[found, split[now]]
            top = np.lexsort((found, -scores))[:k]
            scores, found = scores[top], found[top]
            parts = np.r_[start[now], middle + held], np.r_[middle, end[now]]
            new_bound, new_split = self.bounds(*parts)
            start, end = np.r_[start[later], parts[0]], np.r_[end[later], parts[1]]
            bound, split = np.r_[bound[later], new_bound], np.r_[split[later], new_split]
            opened = min(OPENED, 2 * opened)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text",
                     shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank (from 1), doc_id, score; ties go to the smaller doc_id.

    A term held by df of N documents weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). Its impact in a
    document is w * (1000000000 tf div (1000 tf + 20 m)), where m is 50 + 50 n div the mean length.
    """
    def rows(frame: DataFrame, key: str, text: str) -> DataFrame:
        return frame.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))

    wanted = term_counts(rows(items, item_col, item_text_col))
    wanted = kept_table(wanted.filter("term <> '' and id is not null").select(F.col("id").alias("item_id"), "term").distinct(), "item-terms")
    blocks = -(-wanted.select("item_id").distinct().count() // BLOCK_ITEMS) or 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    searched = wanted.select("term").union(docs.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    postings = kept_table(term_counts(rows(docs, id_col, text_col)).join(searched, "term"), "postings")

    held = postings.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    n_docs, n_terms = held.filter("term = ''").select("df", "total").first() or (0, 1)
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = kept_table(held.filter("term <> ''").select("term", weight.alias("w"))
                          .join(wanted.select("term", "block").distinct(), "term"), "term-weights")
    shards = max(1, -(-postings.count() // shard_postings))
    listed = (postings.filter("id is not null").join(weighted, "term")
              .withColumn("m", F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms}L"))
              .select(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "block", "row", "id", "term",
                      F.expr("w * ((1000000000L * tf) div (1000 * tf + 20 * m))").alias("impact"))
              .filter("impact > 0"))
    asked = (wanted.withColumn("asked_of", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
             .withColumnRenamed("block", "asked_in"))

    def search(lists: pa.Table, questions: pa.Table) -> pa.Table:
        names = lists["term"].combine_chunks().dictionary_encode()
        found = []
        if lists.num_rows and questions.num_rows:
            shard = Shard(*[lists[c].to_numpy() for c in ("row", "id")],
                          names.indices.to_numpy().astype(np.int64), lists["impact"].to_numpy())
            code = pc.index_in(questions["term"], value_set=names.dictionary)
            known = questions.append_column("code", code).filter(pc.is_valid(code))
            for item, codes in known.group_by("item_id").aggregate([("code", "list")]).select(
                    ["item_id", "code_list"]).to_pandas().itertuples(index=False):
                score, doc = shard.best(np.asarray(codes, dtype=np.int64), k)
                found.append(pa.table({"item_id": pa.array([item] * len(doc), pa.int64()), "doc_id": doc, "score": score}))
        return pa.concat_tables(found) if found else pa.table(
            {c: pa.array([], pa.int64()) for c in ("item_id", "doc_id", "score")})

    found = (listed.groupBy("shard", "block").cogroup(asked.groupBy("asked_of", "asked_in"))
             .applyInArrow(search, "item_id bigint, doc_id bigint, score bigint"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
