"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import kept_table


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it can reach.

    Each round takes the smallest root among a node's neighbours, then the root of
    that root, so long chains shorten by half each time. Minima are combined before
    the shuffle, so a node with very many neighbours needs no large group. Once no edge
    leads from one root to another, every root is the smallest node of its component.
    """
    both = kept_table(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b"), "edges")
    roots = kept_table(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                       .select("node", F.least("node", "least").alias("root")), "roots")
    while not both.filter("a < b").join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b").filter(
            "root_a <> root_b").isEmpty():
        seen = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        nearer = kept_table(roots.join(seen, "node").select("node", F.least("root", "near").alias("root")), "roots")
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = kept_table(nearer.join(above, "root").select("node", F.col("top").alias("root")), "roots")
    return roots


def extended(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``roots``, as :func:`components` gives them, after more ``edges`` (a, b): only groups that these join are worked on."""
    ends = (edges.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
            .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    above = components(ends)
    moved = roots.join(above.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return kept_table(moved.union(above.join(roots, "node", "left_anti")), "roots")
