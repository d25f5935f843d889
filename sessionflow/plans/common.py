"""Inputs shared by the jobs: parsed log requests and de-duplicated balancer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sessionflow.functions.logline import parse_log_lines
from sessionflow.sources import tables


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with ``ts_ms, ip, url, ok`` (see :func:`parse_log_lines`)."""
    return parse_log_lines(tables.log_lines(spark, data_dir))


def log_requests(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Good log lines as requests ``line_seq, ts_ms, ip, url`` (+ ``extra`` line columns)."""
    return parsed_lines(spark, data_dir).where("ok").select("line_seq", "ts_ms", "ip", "url", *extra)


def unique_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancer records with a time, re-delivered copies counted once."""
    recs = tables.lb_requests(spark, data_dir).where(F.col("ts").isNotNull())
    return tables.dedup_records(recs)


def table_requests(spark: SparkSession, data_dir: str, dedup: bool = False, *extra: str) -> DataFrame:
    """Balancer records as requests ``ip, ts_ms, url, record_id`` (+ ``extra``)."""
    recs = tables.lb_requests(spark, data_dir)
    if dedup:
        recs = tables.dedup_records(recs.where(F.col("ts").isNotNull()))
    return tables.table_requests(recs, tuple(extra))


def event_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared event rows as requests ``user_id, ts_ms, url, event_id`` (ts read as UTC)."""
    ev = tables.events(spark, data_dir)
    if isinstance(ev.schema["ts"].dataType, TimestampNTZType):
        ms = tables.ntz_epoch_ms("ts")
    else:
        ms = tables.epoch_ms("ts")
    return ev.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", ms.alias("ts_ms"), F.col("event_type").alias("url"), "event_id")
