"""Estimates for dashboards over very large logs, with bounded memory per group.

Distinct counts use mergeable HyperLogLog sketches, quantiles Spark's
Greenwald-Khanna summaries (``percentile_approx``); both aggregate partially on
every map task, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, stitched_runs, window_start
from sessionflow.plans import common
from sessionflow.plans.sessions import log_session_pieces
from sessionflow.plans.traffic import utc_hour

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# HyperLogLog precision (log2 of the register count) for mergeable sketches.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# URLs tracked by a frequent-items summary.
TRACKED_ITEMS = 10_000


def approx_distinct_clients_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: exact requests and an estimate of distinct clients."""
    r = common.log_requests(spark, data_dir).withColumn("hour_ms", window_start(F.col("ts_ms"), 3_600_000))
    return r.groupBy("hour_ms").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.approx_count_distinct("ip", DISTINCT_RSD).cast("double").alias("n_ips_est"))


def approx_unique_urls_per_session(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS,
                                   min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Kept whole sessions with an estimated distinct URL count.

    A URL sketch is built per run in the same aggregate that finds the runs, and
    runs' sketches are merged per session: no request-level join and no URL set.
    """
    reqs = common.log_requests(spark, data_dir)
    runs = stitched_runs(reqs, "ip", gap_ms=gap_ms,
                         extra_aggs=[F.hll_sketch_agg("url", HLL_LG_K).alias("_sk")])
    s = runs.groupBy("ip", "start_ms").agg(
        F.max("last_ts").alias("_end"), F.hll_union_agg("_sk").alias("_sk"))
    s = s.withColumn("len_ms", (F.col("_end") - F.col("start_ms")).cast("bigint"))
    return s.where(F.col("len_ms") > F.lit(min_len_ms)).select(
        "ip", F.col("start_ms").cast("bigint"), "len_ms",
        F.hll_sketch_estimate("_sk").cast("double").alias("n_urls_est"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: kept pieces and estimated quartiles and 99th percentile of their length."""
    p = log_session_pieces(spark, data_dir)
    q = F.percentile_approx("len_ms", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    out = p.groupBy("w_start_ms").agg(F.count(F.lit(1)).cast("bigint").alias("n_sessions"), q.alias("_q"))
    return out.select("w_start_ms", "n_sessions", *[F.col("_q")[i].cast("bigint").alias(n)
                                                    for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_backend_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and backend: answered requests and estimated 50/90/99th backend time."""
    r = common.unique_records(spark, data_dir).where(
        F.col("backend_ip").isNotNull() & (F.col("backend_time") >= 0)).withColumn("hour", utc_hour("ts"))
    q = F.percentile_approx("backend_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = r.groupBy("hour", "backend_ip").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"), q.alias("_q"))
    return out.select("hour", "backend_ip", "n_requests",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_hitter_urls(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """URLs taking at least ``share`` of a UTC day's requests, with estimated counts.

    A day's URLs go into mergeable frequent-items summaries that track a fixed number of them, whatever the number
    of different URLs. A count is never too low, and too high by at most 0.03 % of the day's requests.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    most = F.expr(f"approx_top_k(url, {int(1 / share) + 1}, {TRACKED_ITEMS})")
    days = common.log_requests(spark, data_dir).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_day"), most.alias("urls"))
    return (days.select("day", "n_day", F.explode("urls").alias("found")).where(F.col("found.count") >= share * F.col("n_day"))
            .select("day", F.col("found.item").alias("url"), F.col("found.count").alias("n_est"), "n_day"))
