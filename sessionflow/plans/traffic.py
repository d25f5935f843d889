"""Load and quality reports: request counts, status codes, backends, bytes, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import metrics, ranking
from sessionflow.operators.sessions import WINDOW_MS, window_start
from sessionflow.plans import common
from sessionflow.sources import tables

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def utc_hour(ts: str) -> F.Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_US_PER_DAY)).cast("int"))


def requests_per_window(spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per epoch-aligned tumbling window: requests, distinct clients, first and last time."""
    r = common.log_requests(spark, data_dir).withColumn("w_start_ms", window_start(F.col("ts_ms"), window_ms))
    return r.groupBy("w_start_ms").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"), F.countDistinct("ip").cast("bigint").alias("n_ips"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"))


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC minute: requests, distinct clients, distinct URLs."""
    r = common.log_requests(spark, data_dir).withColumn("m_start_ms", window_start(F.col("ts_ms"), 60_000))
    return r.groupBy("m_start_ms").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"), F.countDistinct("ip").cast("bigint").alias("n_ips"),
        F.countDistinct("url").cast("bigint").alias("n_urls"))


def status_counts(records: DataFrame) -> DataFrame:
    """Per UTC hour and client-facing status: requests, requests no backend took, bytes sent."""
    return records.withColumn("hour", utc_hour("ts")).groupBy("hour", "lb_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("backend_ip").isNull(), 1)).cast("bigint").alias("n_no_backend"),
        F.sum("sent_bytes").cast("bigint").alias("sent_bytes"))


def status_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(common.unique_records(spark, data_dir))


def backend_errors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and backend (no backend is one group): requests, backend and balancer 5xx,
    mean backend time of answered requests."""
    r = common.unique_records(spark, data_dir).withColumn("hour", utc_hour("ts"))
    answered = F.col("backend_time") >= 0
    return r.groupBy("hour", "backend_ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("backend_status").between(500, 599), 1)).cast("bigint").alias("n_backend_5xx"),
        F.count(F.when(F.col("lb_status").between(500, 599), 1)).cast("bigint").alias("n_lb_5xx"),
        F.avg(F.when(answered, F.col("backend_time"))).alias("avg_backend_time"))


def bytes_per_client_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and client: requests, bytes in and out, distinct URLs."""
    r = common.unique_records(spark, data_dir).where(F.col("client_ip").isNotNull()) \
        .withColumn("day", utc_day("ts"))
    return r.groupBy("day", "client_ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.sum("received_bytes").cast("bigint").alias("received_bytes"),
        F.sum("sent_bytes").cast("bigint").alias("sent_bytes"),
        F.countDistinct("url").cast("bigint").alias("n_urls"))


def top_urls_per_window(spark: SparkSession, data_dir: str, k: int = 10, window_ms: int = WINDOW_MS) -> DataFrame:
    """The ``k`` most requested URLs per window, ties by URL ascending."""
    r = common.log_requests(spark, data_dir).withColumn("w_start_ms", window_start(F.col("ts_ms"), window_ms))
    per = r.groupBy("w_start_ms", "url").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"),
                                             F.countDistinct("ip").cast("bigint").alias("n_ips"))
    top = metrics.top_k(per, ["w_start_ms"], [F.desc("n_requests"), F.asc("url")], k)
    return top.select("w_start_ms", "url", "n_requests", "n_ips", F.col("rank").cast("int"))


def slowest_requests_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` answered requests per UTC day with the most balancer plus backend time."""
    r = common.unique_records(spark, data_dir).where(F.col("backend_ip").isNotNull()) \
        .withColumn("day", utc_day("ts")) \
        .withColumn("total_s", F.col("request_time") + F.col("backend_time") + F.col("response_time"))
    top = metrics.top_k(r, ["day"], [F.desc("total_s"), F.asc("record_id")], k)
    return top.select("day", F.col("rank").cast("int"), "record_id", "client_ip", "url", "total_s")


def busiest_clients_per_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` clients with the most requests per UTC hour and their share of the hour."""
    r = common.log_requests(spark, data_dir).withColumn("hour_ms", window_start(F.col("ts_ms"), 3_600_000))
    per = r.groupBy("hour_ms", "ip").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))
    hours = per.groupBy("hour_ms").agg(F.sum("n_requests").alias("_hour_total"))
    top = metrics.top_k(per, ["hour_ms"], [F.desc("n_requests"), F.asc("ip")], k)
    return top.join(hours, "hour_ms").select(
        "hour_ms", F.col("rank").cast("int"), "ip", "n_requests",
        (F.col("n_requests") / F.col("_hour_total")).alias("share"))


def _answered(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.unique_records(spark, data_dir).where(
        F.col("backend_ip").isNotNull() & (F.col("backend_time") >= 0))


def backend_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of backend time per backend (nearest rank)."""
    r = _answered(spark, data_dir)
    p = ranking.exact_percentiles(r, ["backend_ip"], "backend_time", "record_id", [50, 90, 99])
    return p.select("backend_ip", "n_requests", "p50", "p90", "p99")


def dedup_redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of re-delivered copies: the earliest delivery and the group size."""
    return tables.dedup_records(tables.lb_requests(spark, data_dir), with_count=True)
