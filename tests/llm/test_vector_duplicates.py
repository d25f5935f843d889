"""Groups of near vectors against all cosines."""

import numpy as np
import pytest

from sessionflow.llm import vector_duplicates
from sessionflow.llm.vector_duplicates import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def by_hand(rows, threshold):
    good = [(i, np.array(v, dtype=float), label) for i, v, label in rows
            if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, v, a in good:
        for j, w, b in good:
            if i < j and a == b and len(v) == len(w) and v @ w >= threshold * np.linalg.norm(v) * np.linalg.norm(w):
                links[i].add(j)
                links[j].add(i)
    root = {}
    for i in sorted(links):
        reached = [i] if i not in root else []
        while reached:
            j = reached.pop()
            if j not in root:
                root[j] = i
                reached += links[j]
    return sorted((i, len(links[i]), root[i], root[i] == i) for i in links)


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_equals_all_cosines(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(4)
    centers = draw.standard_normal((12, 16))
    rows = []
    for n, spread in [(250, 0.05), (120, 0.12), (60, 0.2), (150, 1.0)]:
        for c in draw.integers(0, 3, n):
            rows.append([float(np.float32(x)) for x in centers[c + len(rows) % 3] + spread * draw.standard_normal(16)])
    rows += [rows[3]] * 40 + [[2 * x for x in rows[3]]] * 2
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    rows += [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 16, 1), (9003, [None] * 16, 1), (9004, [float("nan")] * 16, 1),
             (9005, rows[3][1], None), (9006, rows[3][1][:8], 1), (9007, [float("inf")] + [1.0] * 15, 1)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 0.98)


def test_odd_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0)], SCHEMA)
    assert sorted(map(str, near_vectors(twice).collect())) == sorted(map(str, [
        spark.createDataFrame([r], "vec_id bigint, n_links bigint, component_id bigint, kept boolean").first()
        for r in [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]]))
