"""Parquet tables of the log store and adapters from them to request rows.

Request rows are the common input of every session operator:
``(key..., ts_ms bigint, url string, seq bigint)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that tell two balancer records apart even when they are copies of one
# request: the id given at ingestion and the delivery time.
DELIVERY_COLUMNS = ("record_id", "delivered_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log text: ``line_seq, log_file, line_no, value``."""
    return read_table(spark, data_dir, "lb_log_lines")


def lb_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancer records already split into columns."""
    return read_table(spark, data_dir, "lb_requests")


def sweep_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_params")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def epoch_ms(ts: str) -> F.Column:
    """Epoch milliseconds of a timestamp column, micros cut off (floor)."""
    return F.unix_millis(F.col(ts))


def ntz_epoch_ms(ts: str) -> F.Column:
    """Epoch ms of a zone-less timestamp read as UTC, independent of the session zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")
    return F.floor(micros / F.lit(1000)).cast("bigint")


def dedup_records(records: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per group of copies: the copy with the smallest ``record_id``.

    Copies are equal in every column except ``record_id`` and ``delivered_at``
    (nulls equal, strings exact). Grouping on all content columns aggregates
    map-side, so even a group holding a third of all rows is combined before the
    shuffle; only ``min(record_id)`` and its delivery time are carried.
    """
    content = [c for c in records.columns if c not in DELIVERY_COLUMNS]
    aggs = [F.min("record_id").alias("record_id"), F.min_by("delivered_at", "record_id").alias("delivered_at")]
    if with_count:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias("n_copies"))
    out = records.groupBy(*content).agg(*aggs)
    cols = list(records.columns) + (["n_copies"] if with_count else [])
    return out.select(*cols)


def table_requests(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Balancer records as requests ``ip, ts_ms, url, record_id`` (rows with a time and client)."""
    return records.where(F.col("ts").isNotNull() & F.col("client_ip").isNotNull()).select(
        F.col("client_ip").alias("ip"), epoch_ms("ts").alias("ts_ms"), "url", "record_id", *extra)
