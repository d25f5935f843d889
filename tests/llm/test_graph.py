"""Connected components against a plain search, on made-up edges."""

import random

from sessionflow.llm import graph


def plain_roots(edges):
    root = {x: x for edge in edges for x in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_more_edges_extend_known_components(spark, monkeypatch):
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 130)]
    first = chain + [(rnd.randrange(60), rnd.randrange(60, 90)) for _ in range(40)] + [(500, 500 + i) for i in range(1, 30)]
    more = [(130, 529), (7, 200), (200, 201), (300, 301), (110, 3)]
    table = lambda edges: spark.createDataFrame(edges, "a bigint, b bigint")
    known = graph.components(table(first))
    assert {r.node: r.root for r in known.collect()} == plain_roots(first)

    sizes = []
    kept = graph.kept_table

    def counted(frame, name):
        result = kept(frame, name)
        sizes.append((name, result.count()))
        return result

    monkeypatch.setattr(graph, "kept_table", counted)
    assert {r.node: r.root for r in graph.extended(known, table(more)).collect()} == plain_roots(first + more)
    # The edges known before are not gone through again.
    assert [n for name, n in sizes if name == "edges"] == [2 * len(more)]
