"""Exact positions in a sorted order, without sending a group to one task.

``Window.orderBy`` with no partition (or with a hot partition key) sorts on one
core. Here the rows are range-partitioned on the full sort order (Spark samples
the data to pick split points, so a group holding a third of all rows is spread
over many partitions), sorted inside each partition, and numbered from a small
table of per-partition counts: one row per partition and group, whose prefix sums
give every partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.storage import written_table


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "pos",
              num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row within its group in ascending ``order``.

    ``order`` must make rows of a group distinct (end it with a unique column) so
    that positions are deterministic. Also adds ``_n``: the group's row count.
    """
    group, order = list(group), list(order)
    n = _partitions(df, num_partitions)
    # Written once: the split points are sampled, so a second evaluation could cut the rows elsewhere.
    s = written_table(df.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
                      .withColumn("_pid", F.spark_partition_id())
                      .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = s.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    wg = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_pid")
    counts = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
              .withColumn("_n", F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    out = s.join(counts.select("_pid", *group, "_off", "_m0", "_n"), ["_pid", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")) \
        .drop("_pid", "_mid", "_off", "_m0")


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, tie: str,
                      percents: Sequence[float], num_partitions: int | None = None) -> DataFrame:
    """Per group: ``n_requests`` and, for each p, the value at position ceil(p/100 * n).

    Output columns ``p<p>`` (e.g. ``p50``). ``tie`` is a unique column that makes
    the order total.
    """
    group = list(group)
    pos = positions(df.select(*group, value, tie), group, [value, tie], "_pos", num_partitions)
    targets = [(p, F.ceil(F.lit(p / 100.0) * F.col("_n"))) for p in percents]
    hit = F.lit(False)
    for _, t in targets:
        hit = hit | (F.col("_pos") == t)
    picked = pos.where(hit)
    aggs = [F.max("_n").cast("bigint").alias("n_requests")]
    for p, t in targets:
        aggs.append(F.max(F.when(F.col("_pos") == t, F.col(value))).alias(f"p{int(p)}"))
    return picked.groupBy(*group).agg(*aggs)


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row in the total ``order`` (ascending columns)."""
    cols = [c if isinstance(c, str) else c for c in order]
    return positions(df, [], cols, name, num_partitions).drop("_n")
