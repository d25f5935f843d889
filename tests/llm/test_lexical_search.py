"""Ranked search against scores counted word by word."""

import math
import random
import re
from collections import Counter

import pytest

from sessionflow.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score:
                scores.append((-score, doc))
        result += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_postings", [300, 1 << 20])
def test_equals_scores_by_hand(spark, shard_postings):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÜBER", "x-y", "A.b", "été", "世界"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    docs = [(i, text(draw.choice([1, 5, 20, 60]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, " .,! "), (2003, text(30_000))]
    items = [(i, text(draw.choice([1, 4, 12]))) for i in range(20)] + [(50, "absent"), (51, None), (52, docs[7][1])]
    found = ranked_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(items, "item_id bigint, text string"), k=9, shard_postings=shard_postings)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 9)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "red fox", 9), (None, "fox", 9)], "item_id bigint, text string, doc_id int")
    docs = spark.createDataFrame([(5, "fox", 1), (5, "fox", 1), (None, "red fox", 1), (3, "hen", 1)],
                                 "doc_id bigint, text string, item_id int")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_documents(docs, items).collect()] == [(1, 1, 5), (1, 2, 5)]
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
