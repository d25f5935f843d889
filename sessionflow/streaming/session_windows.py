"""Gap sessions as Spark's own session windows, and how far they agree with the batch sessions.

The stream takes one file, an hour of the log, per micro-batch. Spark's watermark follows the
largest request time of the hours before, less a lag; its state store holds the open sessions,
drops lines that come after their session could have closed, and appends each session to a
parquet table once the watermark has passed it. When the input has ended, the sessions still open are
read from the state store.

State holds one small row per open session. Distinct URLs, which no bound holds for a client
that is never silent, are counted from the log afterwards: sessions of one client never
overlap, so a line's time names its session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.logline import file_hour_ms, parse_log_lines
from sessionflow.operators.ordered import hour_marks
from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, gap_sessions
from sessionflow.storage import written_table
from sessionflow.streaming.jobs import LAG_MS, file_stream, state_session
from sessionflow.streaming.store import log

SETTINGS = {
    # A line is late by the watermark of its own micro-batch, not by that of the one before.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Sessions close only after an hour's lines have joined them, wherever a run stops and starts again.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
SESSION_COLUMNS = ("ip", "start_ms", "end_ms", "n_requests")


def run_session_windows(spark: SparkSession, landing: str, out_dir: str, gap_ms: int = GAP_MS,
                        lag_ms: int = LAG_MS) -> DataFrame:
    """All sessions (ip, start_ms, end_ms, n_requests) of the hourly files that have landed.

    A later call with the same ``out_dir`` goes on where this one stopped.
    """
    own = state_session(spark)
    for name, value in SETTINGS.items():
        own.conf.set(name, value)
    schema = own.read.option("recursiveFileLookup", "true").parquet(landing).schema
    requests = (parse_log_lines(file_stream(own, landing, schema, files_per_batch=1)).where("ok")
                .select(F.timestamp_millis("ts_ms").alias("ts"), "ts_ms", "ip")
                .withWatermark("ts", f"{lag_ms} milliseconds"))
    sessions = (requests.groupBy(F.session_window("ts", f"{gap_ms} milliseconds"), "ip")
                .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("n_requests")))
    query = (sessions.select(*SESSION_COLUMNS).writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_dir}/closed").option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    closed = spark.read.schema("ip string, start_ms bigint, end_ms bigint, n_requests bigint").parquet(f"{out_dir}/closed")
    still_open = spark.read.format("statestore").load(f"{out_dir}/progress").select("value.*")
    # The state names its aggregates by position: after the window and the client come start, end and count.
    return closed.unionByName(still_open.select(*still_open.columns[1:]).toDF(*SESSION_COLUMNS))


def with_lateness(requests: DataFrame, gap_ms: int = GAP_MS, lag_ms: int = LAG_MS) -> DataFrame:
    """``requests`` (log_file, ts_ms, ...) with ``late``: whether the stream drops them."""
    requests = requests.withColumn("hour", file_hour_ms(F.col("log_file")))
    late = F.coalesce(F.col("ts_ms") + gap_ms <= F.col("mark"), F.lit(False))
    return requests.join(hour_marks(requests, lag_ms), "hour").withColumn("late", late).drop("hour", "mark")


def count_urls(sessions: DataFrame, requests: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """``sessions`` (ip, start_ms, end_ms, ...), which don't overlap, with the number of their distinct URLs."""
    part = lambda ms: F.floor(F.col(ms) / gap_ms)
    spans = sessions.select("ip", "start_ms", "end_ms", F.explode(F.sequence(part("start_ms"), part("end_ms"))).alias("part"))
    seen = requests.select("ip", "ts_ms", "url", part("ts_ms").alias("part")).distinct()
    urls = (seen.join(spans, ["ip", "part"]).where(F.col("ts_ms").between(F.col("start_ms"), F.col("end_ms")))
            .select("ip", "start_ms", "url").distinct()
            .groupBy("ip", "start_ms").agg(F.count("*").alias("n_urls")))
    return sessions.join(urls, ["ip", "start_ms"])


def compare_with_batch(spark: SparkSession, landing: str, out_dir: str, gap_ms: int = GAP_MS,
                       min_len_ms: int = MIN_LEN_MS) -> DataFrame:
    """The stream's kept sessions beside those of the whole log, one row per client and start.

    ``same`` tells whether length, URLs and requests agree; where a session is missing on one
    side, its columns are null.
    """
    closed = written_table(run_session_windows(spark, landing, out_dir, gap_ms), "stream-sessions")
    lines = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    requests = with_lateness(parse_log_lines(lines).where("ok").select("log_file", "ts_ms", "ip", "url"), gap_ms)
    requests = written_table(requests, "stream-requests")
    log.warning("%s late lines dropped", requests.where("late").count())
    sides = []
    for prefix, sessions in (("", count_urls(closed, requests.where("not late"), gap_ms)),
                             ("batch_", gap_sessions(requests, "ip", gap_ms=gap_ms))):
        length = F.col("end_ms") - F.col("start_ms")
        sides.append(sessions.where(length > min_len_ms).select(
            "ip", "start_ms", length.alias(f"{prefix}len_ms"), F.col("n_urls").alias(f"{prefix}n_urls"),
            F.col("n_requests").alias(f"{prefix}n_requests")))
    equal = F.lit(True)
    for name in ("len_ms", "n_urls", "n_requests"):
        equal &= F.col(name) == F.col(f"batch_{name}")
    return sides[0].join(sides[1], ["ip", "start_ms"], "full").withColumn("same", F.coalesce(equal, F.lit(False)))
