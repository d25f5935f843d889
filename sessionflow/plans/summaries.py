"""Reports answered from small stored summaries of the log, one per hour or day, instead of the log itself.

A job that runs every hour or day needs to read only what is new, store its summary and merge it with the older ones:
distinct URLs as Theta sketches, lateness as KLL quantile sketches, engagement as the unbroken runs of each client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.logline import file_hour_ms, hour_floor_ms
from sessionflow.operators import metrics
from sessionflow.operators.ordered import hour_marks
from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, stitched
from sessionflow.plans import common
from sessionflow.storage import written_table

DAY_MS = 86_400_000
#: Base-2 logarithm of the hashes a URL sketch keeps: a standard error of 0.4 % of all URLs.
URL_SKETCH = 16
#: Size of a lateness sketch: ranks are right to 0.02 %.
LATENESS_SKETCH = 32_768


def utc_day(ms: str | Column) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


# ------------------------------------------------------------------ new URLs

def daily_urls(requests: DataFrame) -> DataFrame:
    """One summary per day: day, n_requests and a sketch of its URLs."""
    return requests.groupBy(utc_day("ts_ms").alias("day")).agg(
        F.count("*").alias("n_requests"), F.theta_sketch_agg("url", URL_SKETCH).alias("urls"))


def new_urls(days: DataFrame) -> DataFrame:
    """Per day of :func:`daily_urls`, estimates of its distinct URLs and of those no earlier day has."""
    earlier = F.theta_union_agg("urls", URL_SKETCH).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    first = F.row_number().over(Window.orderBy("day")) == 1
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return days.withColumns({"earlier": earlier, "first": first}).select(
        "day", "n_requests", estimate("urls").alias("n_urls_est"),
        F.when(F.col("first"), estimate("urls")).otherwise(estimate(F.theta_difference("urls", "earlier"))).alias("n_new_est"))


def approx_new_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs of each day, and how many of them were never requested before."""
    return new_urls(written_table(daily_urls(common.log_requests(spark, data_dir)), "daily-urls"))


# ------------------------------------------------------------------ watermark lag

def hourly_lateness(lines: DataFrame) -> DataFrame:
    """One summary per file hour of ``lines`` (log_file, ts_ms): hour, n_lines and a sketch of how far its
    lines lie behind the largest time of earlier hours."""
    lines = lines.select(file_hour_ms(F.col("log_file")).alias("hour"), "ts_ms")
    behind = F.greatest(F.coalesce(F.col("mark") - F.col("ts_ms"), F.lit(0)), F.lit(0))
    return (lines.join(hour_marks(lines, lag_ms=0), "hour").groupBy("hour")
            .agg(F.count("*").alias("n_lines"), F.kll_sketch_agg_bigint(behind, LATENESS_SKETCH).alias("behind")))


def lags_by_day(hours: DataFrame, permille: Sequence[int]) -> DataFrame:
    """Per day of :func:`hourly_lateness`, the lag that so many of 1,000 lines up to its end do not exceed."""
    days = hours.groupBy(utc_day("hour").alias("day")).agg(
        F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_bigint("behind", LATENESS_SKETCH).alias("behind"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("day", F.sum("n_lines").over(so_far).alias("n_lines"),
                        F.kll_merge_agg_bigint("behind", LATENESS_SKETCH).over(so_far).alias("behind"))
    lag = lambda p: F.struct(F.lit(p).alias("on_time_permille"),
                             F.kll_sketch_get_quantile_bigint("behind", F.lit(p / 1000)).alias("lag_ms"))
    return (known.select("day", "n_lines", F.explode(F.array(*map(lag, permille))).alias("lag"))
            .select("day", "lag.*", "n_lines"))


def watermark_lag_choice(spark: SparkSession, data_dir: str, permille: Sequence[int] = (900, 990, 999)) -> DataFrame:
    """The watermark lag that keeps a wanted share of log lines on time, as known at the end of each day."""
    return lags_by_day(written_table(hourly_lateness(common.log_requests(spark, data_dir, "log_file")), "hourly-lateness"), permille)


# ------------------------------------------------------------------ engaged clients

def hourly_runs(requests: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The unbroken runs of each client within each hour: ip, hour, first_ts, last_ts.

    A client has as many runs an hour as gaps fit into it at most, plus one.
    """
    return (requests.groupBy("ip", hour_floor_ms(F.col("ts_ms")).alias("hour"), F.floor(F.col("ts_ms") / max(gap_ms, 1)).alias("run"))
            .agg(F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts")).drop("run"))


def engaged_over_days(runs: DataFrame, n_days: Sequence[int], k: int, gap_ms: int = GAP_MS,
                      min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """Per day with requests and number of days up to it, the ``k`` clients with the most session time in them."""
    runs = runs.withColumn("own_day", utc_day("hour"))
    days = runs.select(F.col("own_day").alias("day")).distinct()

    def ranges(n: int) -> Column:
        """The days whose last ``n`` days hold the run's own day."""
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                           lambda later: F.struct(F.lit(n).alias("n_days"), F.date_add("own_day", later).alias("day")))

    spans = F.explode(F.flatten(F.array(*map(ranges, n_days))))
    within = runs.withColumn("span", spans).select("ip", "first_ts", "last_ts", "span.*").join(F.broadcast(days), "day")
    sessions = (stitched(within, ["day", "n_days", "ip"], gap_ms).groupBy("day", "n_days", "ip", "start_ms")
                .agg((F.max("last_ts") - F.col("start_ms")).alias("len_ms")).where(F.col("len_ms") > min_len_ms))
    totals = sessions.groupBy("day", "n_days", "ip").agg(F.sum("len_ms").alias("total_ms"), F.count("*").alias("n_sessions"))
    return (metrics.top_k(totals, ["day", "n_days"], [F.desc("total_ms"), F.asc("ip")], k)
            .select("day", "n_days", "rank", "ip", "total_ms", "n_sessions"))


def rolling_engaged_clients(spark: SparkSession, data_dir: str, n_days: Sequence[int] = (1, 3, 7), k: int = 10) -> DataFrame:
    """The most engaged clients of the last one, three and seven days, for each day."""
    return engaged_over_days(written_table(hourly_runs(common.log_requests(spark, data_dir)), "hourly-runs"), n_days, k)
