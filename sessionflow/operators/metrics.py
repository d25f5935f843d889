"""Aggregates over session pieces: averages, per-client totals, top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def int_div(total: str, count: str) -> Column:
    """``total div count`` on longs, truncating toward zero; null when count is 0."""
    return F.expr(f"CASE WHEN {count} > 0 THEN CAST({total} AS BIGINT) div CAST({count} AS BIGINT) END")


def average_per_window(pieces: DataFrame, window: str = "w_start_ms", length: str = "len_ms") -> DataFrame:
    """Mean piece length per window by truncating integer division; windows
    without pieces give no row."""
    return pieces.groupBy(window).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum(length).alias("_sum")
    ).select(F.col(window), F.col("n_sessions").cast("bigint"),
             int_div("_sum", "n_sessions").alias("avg_len_ms"))


def totals_per_key(pieces: DataFrame, group: Sequence[str], length: str = "len_ms") -> DataFrame:
    """Cumulative length, number of pieces and longest piece per group."""
    return pieces.groupBy(*group).agg(
        F.sum(length).cast("bigint").alias("total_ms"),
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
        F.max(length).cast("bigint").alias("max_len_ms"))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int | Column,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition by ``order`` (a total order, so no ties).

    ``row_number() <= k`` is planned as a window group limit that also runs before
    the shuffle, so at most k rows per partition value leave each map task.
    """
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))).orderBy(*order)
    limit = F.lit(int(k)) if isinstance(k, int) else k
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= limit)
