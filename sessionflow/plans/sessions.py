"""Session jobs: pieces, whole sessions and the engagement reports built on them.

Three request sources feed the same operators:

* log lines (``lb_log_lines``), parsed; key ``ip``, tie-break ``line_seq``;
* balancer records (``lb_requests``); key ``client_ip``, tie-break ``record_id``;
* the shared event table (``events``); key ``user_id``, tie-break ``event_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.logline import parse_log_lines
from sessionflow.operators import metrics, ordered
from sessionflow.operators.sessions import (GAP_MS, MIN_LEN_MS, WINDOW_MS, gap_sessions, mark_requests,
                                             session_pieces, stitched_runs)
from sessionflow.plans import common, parsing
from sessionflow.sources import tables

# Client address of the proxy that forwards a tenth of the shop's traffic.
HOT_PROXY_IP = "198.18.7.21"

_MS_PER_DAY = 86_400_000


# ---------------------------------------------------------------- log lines

def log_session_pieces(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS,
                       window_ms: int = WINDOW_MS, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Kept session pieces of the log: ``w_start_ms, ip, start_ms, len_ms, n_urls``."""
    return session_pieces(common.log_requests(spark, data_dir), "ip", gap_ms=gap_ms,
                          window_ms=window_ms, min_len_ms=min_len_ms)


def sessionize_requests(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Every good line with its session start, running length and new-URL flag."""
    marked = mark_requests(common.log_requests(spark, data_dir), "ip", seq="line_seq", gap_ms=gap_ms)
    return marked.select("line_seq", "ip", "ts_ms", "start_ms", "len_ms", "is_new")


def gap_sessions_unsplit(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS,
                         min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Whole gap sessions of the log (not cut at windows), kept when longer than ``min_len_ms``."""
    s = gap_sessions(common.log_requests(spark, data_dir), "ip", gap_ms=gap_ms)
    return s.where(F.col("len_ms") > F.lit(min_len_ms)).select(
        "ip", "start_ms", "end_ms", "len_ms", "n_urls", "n_requests")


def sessions_arrival_order(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS,
                           window_ms: int = WINDOW_MS, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Kept session pieces with requests taken in file order, as a stateful stream reader sees them."""
    return ordered.arrival_pieces(common.log_requests(spark, data_dir), "ip", seq="line_seq",
                                  gap_ms=gap_ms, window_ms=window_ms, min_len_ms=min_len_ms)


def hot_client_sessions(spark: SparkSession, data_dir: str, ip: str = HOT_PROXY_IP) -> DataFrame:
    """Kept session pieces of one client. Sessions are per client, so filtering first is exact."""
    reqs = common.log_requests(spark, data_dir).where(F.col("ip") == F.lit(ip))
    return session_pieces(reqs, "ip")


def engaged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and client: total kept session time, number and longest of its pieces."""
    return metrics.totals_per_key(log_session_pieces(spark, data_dir), ["w_start_ms", "ip"])


def engaged_top(pieces: DataFrame, key: str = "ip", k: int = 10) -> DataFrame:
    """The ``k`` keys with the most cumulative piece time per window, ties by key ascending."""
    totals = pieces.groupBy("w_start_ms", key).agg(F.sum("len_ms").cast("bigint").alias("total_ms"))
    ranked = metrics.top_k(totals, ["w_start_ms"], [F.desc("total_ms"), F.asc(key)], k)
    return ranked.select("w_start_ms", key, "total_ms", F.col("rank").cast("int"))


def engaged_by_average(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per window, the ``k`` clients with the longest average kept piece."""
    per = log_session_pieces(spark, data_dir).groupBy("w_start_ms", "ip").agg(
        F.sum("len_ms").alias("_sum"), F.count(F.lit(1)).cast("bigint").alias("n_sessions"))
    per = per.withColumn("avg_len_ms", metrics.int_div("_sum", "n_sessions"))
    ranked = metrics.top_k(per, ["w_start_ms"], [F.desc("avg_len_ms"), F.asc("ip")], k)
    return ranked.select("w_start_ms", "ip", "avg_len_ms", "n_sessions", F.col("rank").cast("int"))


def engaged_top10_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most kept session time over the whole log (sessions not split)."""
    kept = gap_sessions_unsplit(spark, data_dir)
    totals = kept.groupBy("ip").agg(F.sum("len_ms").cast("bigint").alias("total_ms"),
                                    F.count(F.lit(1)).cast("bigint").alias("n_sessions"))
    ranked = metrics.top_k(totals, [], [F.desc("total_ms"), F.asc("ip")], k)
    return ranked.select(F.col("rank").cast("int"), "ip", "total_ms", "n_sessions")


def average_session_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: kept whole sessions, their mean length (truncating) and distinct clients."""
    kept = gap_sessions_unsplit(spark, data_dir)
    one = kept.agg(F.count(F.lit(1)).cast("bigint").alias("n_sessions"), F.sum("len_ms").alias("_sum"),
                   F.countDistinct("ip").cast("bigint").alias("n_ips"))
    return one.select("n_sessions", metrics.int_div("_sum", "n_sessions").alias("avg_len_ms"), "n_ips")


def _all_log_sessions(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    return gap_sessions(common.log_requests(spark, data_dir), "ip", url=url)


def returning_clients(spark: SparkSession, data_dir: str, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Per client: sessions, distinct UTC days with a session start, first and last start, kept sessions."""
    s = _all_log_sessions(spark, data_dir).withColumn("_day", F.floor(F.col("start_ms") / _MS_PER_DAY))
    return s.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
        F.countDistinct("_day").cast("bigint").alias("n_days"),
        F.min("start_ms").alias("first_start_ms"), F.max("start_ms").alias("last_start_ms"),
        F.count(F.when(F.col("len_ms") > F.lit(min_len_ms), 1)).cast("bigint").alias("n_kept"))


def _utc_date(ms_col: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(ms_col) / _MS_PER_DAY).cast("int"))


def sessions_per_day(spark: SparkSession, data_dir: str, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Per UTC day of session start: sessions, clients, kept sessions, their total and mean length."""
    s = _all_log_sessions(spark, data_dir).withColumn("day", _utc_date("start_ms"))
    kept = F.col("len_ms") > F.lit(min_len_ms)
    per = s.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
        F.countDistinct("ip").cast("bigint").alias("n_ips"),
        F.count(F.when(kept, 1)).cast("bigint").alias("n_kept"),
        F.coalesce(F.sum(F.when(kept, F.col("len_ms"))), F.lit(0)).cast("bigint").alias("sum_len_ms"))
    return per.withColumn("avg_len_ms", metrics.int_div("sum_len_ms", "n_kept"))


def session_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions have 1, 2, 3, ... requests, and from how many clients."""
    s = _all_log_sessions(spark, data_dir)
    return s.groupBy("n_requests").agg(F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
                                       F.countDistinct("ip").cast("bigint").alias("n_ips"))


def session_entry_exit_pages(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """First and last URL of every session, in (time, line) order, with its request count."""
    reqs = common.log_requests(spark, data_dir)
    order = F.struct("ts_ms", "line_seq")
    runs = stitched_runs(reqs, "ip", gap_ms=gap_ms, extra_aggs=[
        F.min_by("url", order).alias("_entry"), F.max_by("url", order).alias("_exit")])
    return runs.groupBy("ip", "start_ms").agg(
        F.min_by("_entry", "first_ts").alias("entry_url"), F.max_by("_exit", "last_ts").alias("exit_url"),
        F.sum("n").cast("bigint").alias("n_requests"))


def concurrent_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions active in each UTC minute: a session covers every minute from its first to last request."""
    s = _all_log_sessions(spark, data_dir)
    minutes = s.select("ip", F.explode(F.sequence(F.floor(F.col("start_ms") / 60000),
                                                  F.floor(F.col("end_ms") / 60000))).alias("_m"))
    return minutes.groupBy("_m").agg(F.count(F.lit(1)).cast("bigint").alias("n_active"),
                                     F.countDistinct("ip").cast("bigint").alias("n_ips")) \
        .select((F.col("_m") * 60000).cast("bigint").alias("m_start_ms"), "n_active", "n_ips")


def inter_request_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses between consecutive requests of a client, counted per whole minute.

    Requests are first combined per ``(ip, ts_ms)`` (repeats are pauses of 0), so
    the window over one client and minute sorts at most 60000 distinct times,
    however hot the client. Pauses across minute edges come from a window over
    the client's active minutes.
    """
    reqs = common.log_requests(spark, data_dir)
    times = reqs.groupBy("ip", "ts_ms").agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_mb", F.floor(F.col("ts_ms") / 60000))
    repeats = times.where(F.col("_c") > 1).select("ip", F.lit(0).cast("bigint").alias("gap_min"),
                                                  (F.col("_c") - 1).alias("_n"))
    wm = Window.partitionBy("ip", "_mb").orderBy("ts_ms")
    inside = times.withColumn("_prev", F.lag("ts_ms").over(wm)).where(F.col("_prev").isNotNull()) \
        .select("ip", F.floor((F.col("ts_ms") - F.col("_prev")) / 60000).cast("bigint").alias("gap_min"),
                F.lit(1).cast("bigint").alias("_n"))
    minutes = times.groupBy("ip", "_mb").agg(F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"))
    wc = Window.partitionBy("ip").orderBy("_mb")
    across = minutes.withColumn("_prev", F.lag("_last").over(wc)).where(F.col("_prev").isNotNull()) \
        .select("ip", F.floor((F.col("_first") - F.col("_prev")) / 60000).cast("bigint").alias("gap_min"),
                F.lit(1).cast("bigint").alias("_n"))
    gaps = repeats.unionByName(inside).unionByName(across)
    per_ip = gaps.groupBy("gap_min", "ip").agg(F.sum("_n").alias("_n"))
    return per_ip.groupBy("gap_min").agg(F.sum("_n").cast("bigint").alias("n_gaps"),
                                         F.count(F.lit(1)).cast("bigint").alias("n_ips"))


def page_flow(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Moves from one URL to a client's next one within ``gap_ms``, with each move's share of its URL.

    Lines delivered again count once. A client's requests are ordered minute by minute, so a busy
    client is spread over many groups; moves across minutes come from the last request of one
    active minute and the first of the next.
    """
    lines = parse_log_lines(parsing.dedup_redelivered_lines(spark, data_dir)).where("ok")
    reqs = lines.select("ip", F.floor(F.col("ts_ms") / 60000).alias("_mb"), F.struct("ts_ms", "line_seq", "url").alias("_to"))
    minutes = reqs.groupBy("ip", "_mb").agg(F.min("_to").alias("_to"), F.max("_to").alias("_last"))
    inside = reqs.withColumn("_from", F.lag("_to").over(Window.partitionBy("ip", "_mb").orderBy("_to")))
    across = minutes.withColumn("_from", F.lag("_last").over(Window.partitionBy("ip").orderBy("_mb")))
    moves = (inside.select("ip", "_from", "_to").unionByName(across.select("ip", "_from", "_to"))
             .where(F.col("_to.ts_ms") - F.col("_from.ts_ms") <= gap_ms)
             .groupBy(F.col("_from.url").alias("from_url"), F.col("_to.url").alias("to_url"), "ip")
             .agg(F.count(F.lit(1)).alias("_n")))
    pairs = moves.groupBy("from_url", "to_url").agg(F.sum("_n").alias("n_moves"), F.count(F.lit(1)).alias("n_ips"))
    starts = moves.groupBy("from_url").agg(F.sum("_n").alias("_all"))
    return pairs.join(starts, "from_url").select("from_url", "to_url", "n_moves", "n_ips",
                                                 (F.col("n_moves") / F.col("_all")).alias("share"))


# ---------------------------------------------------------------- balancer records

def request_table_sessions(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS,
                           window_ms: int = WINDOW_MS, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Kept session pieces from the balancer records (copies change nothing: they repeat a request)."""
    return session_pieces(common.table_requests(spark, data_dir), "ip", gap_ms=gap_ms,
                          window_ms=window_ms, min_len_ms=min_len_ms)


def sessions_by_ip_and_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept session pieces keyed by (client address, user agent); a missing agent is one value."""
    reqs = common.table_requests(spark, data_dir, False, "user_agent")
    p = session_pieces(reqs, ["ip", "user_agent"], null_safe=True)
    return p.select("w_start_ms", "ip", "user_agent", "start_ms", "len_ms", "n_urls")


def session_error_counts(spark: SparkSession, data_dir: str, min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Per kept whole session of the records: requests, 5xx answers and requests no backend took."""
    reqs = common.table_requests(spark, data_dir, True, "lb_status", "backend_ip")
    s = gap_sessions(reqs, "ip", url=None, extra_aggs=[
        F.count(F.when(F.col("lb_status").between(500, 599), 1)).alias("n_5xx"),
        F.count(F.when(F.col("backend_ip").isNull(), 1)).alias("n_no_backend")])
    return s.where(F.col("len_ms") > F.lit(min_len_ms)).select(
        "ip", "start_ms", "len_ms", "n_requests", F.col("n_5xx").cast("bigint"),
        F.col("n_no_backend").cast("bigint"))


def sweep_pieces(requests: DataFrame, params: DataFrame) -> DataFrame:
    """The session pieces of ``requests`` (ip, ts_ms) under every row of ``params`` at once, all lengths kept.

    Requests closer together than any gap form a run, whatever the parameters. Each run's pause after the one
    before is measured once; a parameter set's sessions open at the pauses longer than its gap. Columns:
    those of ``params``, ip, start_ms, w_start_ms and len_ms.
    """
    rules = params.select("gap_ms", "window_ms").distinct().collect()  # a short list of settings
    shortest = max(1, min((r.gap_ms for r in rules), default=1))
    edges = math.gcd(*(r.window_ms for r in rules)) or shortest
    # The widest buckets that no gap fits into and no window edge cuts.
    width = next(edges // n for n in range(-(-edges // shortest), edges + 1) if edges % n == 0)
    runs = (requests.groupBy("ip", F.floor(F.col("ts_ms") / width).alias("bucket"))
            .agg(F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts")))
    by_time = Window.partitionBy("ip").orderBy("first_ts")
    paused = runs.select("ip", "first_ts", "last_ts", (F.col("first_ts") - F.lag("last_ts").over(by_time)).alias("pause"))
    opens = F.coalesce(F.col("pause") > F.col("gap_ms"), F.lit(True))
    start = F.max(F.when(opens, F.col("first_ts"))).over(Window.partitionBy("param_id", "ip").orderBy("first_ts"))
    return (paused.crossJoin(F.broadcast(params)).withColumn("start_ms", start)
            .withColumn("w_start_ms", F.col("first_ts") - F.pmod("first_ts", "window_ms"))
            .groupBy(*params.columns, "ip", "start_ms", "w_start_ms")
            .agg((F.max("last_ts") - F.col("start_ms")).alias("len_ms")))


def _sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    params = tables.sweep_params(spark, data_dir).select("param_id", "gap_ms", "min_len_ms", "window_ms", "top_k")
    return params, sweep_pieces(common.table_requests(spark, data_dir), params)


def parameter_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter set: session pieces, kept pieces and their total and mean length."""
    params, pieces = _sweep(spark, data_dir)
    kept = F.col("len_ms") > F.col("min_len_ms")
    totals = pieces.groupBy("param_id").agg(F.count("*").alias("n_pieces"), F.count_if(kept).alias("n_kept"),
                                            F.sum(F.when(kept, F.col("len_ms"))).alias("sum_len_ms"))
    return (params.select("param_id").join(totals, "param_id", "left").na.fill(0)
            .withColumn("avg_len_ms", metrics.int_div("sum_len_ms", "n_kept")))


def parameter_sweep_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter set and window, the ``top_k`` clients by cumulative kept piece time."""
    _, pieces = _sweep(spark, data_dir)
    totals = (pieces.where("len_ms > min_len_ms").groupBy("param_id", "top_k", "w_start_ms", "ip")
              .agg(F.sum("len_ms").alias("total_ms")))
    return (metrics.top_k(totals, ["param_id", "w_start_ms"], [F.desc("total_ms"), F.asc("ip")], F.col("top_k"))
            .select("param_id", "w_start_ms", "ip", "total_ms", "rank"))


# ---------------------------------------------------------------- shared event table

def event_pieces(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    return session_pieces(common.event_requests(spark, data_dir), "user_id", gap_ms=gap_ms)


def event_sessions_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept session pieces of event-table users with a six hour gap."""
    return event_pieces(spark, data_dir, gap_ms=21_600_000).select(
        "w_start_ms", "user_id", "start_ms", "len_ms", "n_urls")


def event_average_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kept piece length per window for event-table users."""
    return metrics.average_per_window(event_pieces(spark, data_dir)).select(
        "w_start_ms", "n_sessions", "avg_len_ms")


def event_engaged_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most engaged event-table users per window, by total kept piece time."""
    return engaged_top(event_pieces(spark, data_dir), "user_id", 10)
