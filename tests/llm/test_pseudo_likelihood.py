"""Word scores against plain sums over the whole tree, and on made-up texts in and out of order."""

import random
from collections import Counter

import numpy as np
import pytest

from sessionflow.llm import pseudo_likelihood as scorer

SCHEMA = "doc_id bigint, text string"


def scores(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    return {r.doc_id: r for r in scorer.pseudo_likelihood(docs, **options).collect()}


def test_probabilities_of_all_leaves_add_up_to_one():
    rnd = np.random.default_rng(3)
    net = scorer.start()
    net["forks"] += rnd.normal(0, 1, net["forks"].shape)
    odds = rnd.normal(0, 1, 1 << scorer.LEVELS).astype(np.float32)
    around = np.tile(rnd.integers(0, scorer.INPUTS, len(scorer.AROUND)), (1 << scorer.LEVELS, 1))
    assert np.exp(scorer.log_chances(net, odds, around, np.arange(1 << scorer.LEVELS))).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("common", [scorer.COMMON, 64, 1])
def test_without_training_words_score_by_their_counts(spark, monkeypatch, common):
    """Also where rare words, or all of them, are left to the join."""
    monkeypatch.setattr(scorer, "COMMON", common)
    rnd = random.Random(1)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.6)) % 900}" for _ in range(rnd.randint(1, 400))) for _ in range(30)]
    counts = Counter(w for t in texts for w in t.split())
    total = sum(counts.values())
    got = scores(spark, list(enumerate(texts)), rounds=0)
    for i, text in enumerate(texts):
        words = text.split()
        assert got[i].n_words == len(words)
        assert got[i].mean == pytest.approx(np.mean([np.log(counts[w] / total) for w in words]), abs=0.1)


def test_texts_in_order_score_higher(spark):
    """Made-up texts of one repeated sentence, and the same words shuffled."""
    rnd = random.Random(4)
    sentence = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(sentence * 25)) for i in range(60)]
    rows += [(100, " ".join(rnd.sample(sentence * 5, 200)))]
    got = scores(spark, rows)
    assert got[0].mean > got[100].mean + 0.2


def test_words_depend_on_their_neighbours(spark):
    """Two made-up words of equal count change places: each is likely only beside its own neighbours."""
    one, two = "the red apple hangs there", "a cold river flows here"
    rows = [(i, " ".join([one if i % 2 else two] * 40)) for i in range(400)]
    rows += [(1000, one), (1001, one.replace("apple", "river"))]
    got = scores(spark, rows)
    assert got[1000].log_likelihood > got[1001].log_likelihood + 1


def test_odd_rows(spark):
    got = scorer.pseudo_likelihood(spark.createDataFrame(
        [(None, "one two"), (1, None), (2, ""), (3, " \n"), (4, "one TWO"), (4, "one TWO"), (5, "x" * 300_000)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 1)]
    assert all((r.log_likelihood == 0 and r.mean is None) == (r.n_words == 0) for r in got)
    assert len({round(r.log_likelihood, 3) for r in got if r.n_words == 2}) == 1
