"""How out of order the log is: per-client disorder, lateness and watermark coverage.

A line's time is the full 27-character stamp (microseconds kept); its client is
read by fixed position, the quick way an exploratory study slices the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions import logline
from sessionflow.operators import ordered, ranking
from sessionflow.plans import common
from sessionflow.plans.parsing import LOG_MARK_UTC, PREFIX_LINES
from sessionflow.plans.sessions import HOT_PROXY_IP
from sessionflow.sources import tables


def timed_lines(lines: DataFrame, mark_utc: str = LOG_MARK_UTC) -> DataFrame:
    """Lines with a valid 27-character time: ``line_seq, ip, ts_us, ts_s``."""
    ts = logline.micros_time(F.col("value"))
    mark = F.unix_micros(F.try_to_timestamp(F.lit(mark_utc), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return lines.select("line_seq", logline.fixed_width_ip(F.col("value")).alias("ip"),
                        F.unix_micros(ts).alias("ts_us")) \
        .where(F.col("ts_us").isNotNull()) \
        .withColumn("ts_s", (F.col("ts_us") - mark) / F.lit(1e6))


def _disorder(rows: DataFrame, mark_utc: str = LOG_MARK_UTC) -> DataFrame:
    d = ordered.disorder_by_key(rows, "ip", "ts_us", "line_seq")
    mark = F.unix_micros(F.try_to_timestamp(F.lit(mark_utc), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return d.select("ip", ((F.col("first_ts") - mark) / F.lit(1e6)).alias("first_ts_s"),
                    "count_disorder", "count")


def disorder_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client over the whole log: lines whose time is below the previous line's, in file order."""
    return _disorder(timed_lines(tables.log_lines(spark, data_dir)))


def disordered_ips_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with disorder, ranked by amount of disorder and by number of lines (ties by ip)."""
    d = disorder_by_ip(spark, data_dir).where(F.col("count_disorder") > 0).drop("first_ts_s")
    d = ranking.global_rank(d, ["count_disorder", "ip"], "rank_disorder")
    d = ranking.global_rank(d, ["count", "ip"], "rank_count")
    return d.select("ip", "count_disorder", "count", F.col("rank_disorder").cast("int"),
                    F.col("rank_count").cast("int"))


def ip_time_series(spark: SparkSession, data_dir: str, ip: str = HOT_PROXY_IP) -> DataFrame:
    """One client's line times in file order, with their 1-based position."""
    rows = timed_lines(tables.log_lines(spark, data_dir)).where(F.col("ip") == F.lit(ip))
    ranked = ranking.global_rank(rows.select("line_seq", "ts_s"), ["line_seq"], "pos")
    return ranked.select("line_seq", "pos", "ts_s")


def disorder_profile_job(spark: SparkSession, data_dir: str, n: int = PREFIX_LINES,
                         show: bool = True) -> DataFrame:
    """The exploratory profile: per client of the first ``n`` lines, disorder and line count.

    Only clients with disorder are returned; with ``show`` the table is printed
    sorted by disorder and by count, as the study reads it.
    """
    head = tables.log_lines(spark, data_dir).orderBy("line_seq").limit(n)
    prof = _disorder(timed_lines(head)).where(F.col("count_disorder") > 0) \
        .select("ip", F.col("first_ts_s").alias("ts_s"), "count_disorder", "count")
    if show:
        clients = max(1, prof.count())  # at most one per line read
        prof.orderBy("count_disorder", "ip").show(clients, truncate=False)
        prof.orderBy("count", "ip").show(clients, truncate=False)
    return prof


def max_lateness_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, requests older than one seen before, and the largest such lag (ms)."""
    reqs = common.log_requests(spark, data_dir)
    prof = ordered.order_profile(reqs, "ip", "ts_ms", "line_seq")
    behind = F.greatest(F.coalesce(F.col("_behind"), F.lit(0)), F.lit(0))
    return prof.withColumn("_b", behind).groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("_b") > 0, 1)).cast("bigint").alias("n_behind"),
        F.max("_b").cast("bigint").alias("max_behind_ms"))


def watermark_lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watermark lag of the parameter sets: requests that would arrive behind the watermark.

    The watermark follows the largest time seen so far over the whole log, so the
    scan runs in seq ranges with the running maximum carried between them.
    """
    lags = sorted({int(r.lag_ms) for r in tables.sweep_params(spark, data_dir).select("lag_ms").collect()})
    prof = ordered.order_profile(common.log_requests(spark, data_dir), None, "ts_ms", "line_seq")
    return ordered.behind_counts(prof, lags, "lag_ms")


def delivery_disorder_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client of the balancer records, in delivery (record id) order: disorder and largest step back."""
    recs = tables.lb_requests(spark, data_dir).where(F.col("ts").isNotNull() & F.col("client_ip").isNotNull()) \
        .select("client_ip", "record_id", F.unix_micros("ts").alias("ts_us"))
    prof = ordered.order_profile(recs, "client_ip", "ts_us", "record_id")
    back = F.greatest(F.coalesce(F.col("_behind"), F.lit(0)), F.lit(0))
    return prof.groupBy("client_ip").agg(
        F.count(F.when(F.col("_below_prev"), 1)).cast("bigint").alias("count_disorder"),
        F.count(F.lit(1)).cast("bigint").alias("count"),
        (F.max(back) / F.lit(1e6)).alias("max_back_s"))
