"""Sessions in the order in which log lines arrive, kept by a stateful processor.

Each line goes on with its client's session or opens a new one, as soon as it arrives and also
when it is late. A line counts in its window unless that window had closed when the line's hour began. Per client
the state store holds one small row: the session's start and number, the time of the last line and how many lines have come.

Every micro-batch appends a row for each URL of each session piece, with the place in the client's lines where it came
first. URLs are counted from these rows when the input has ended, so no line looks anything up in the state store. The rows
and the state are committed together, so a stopped stream goes on without missing or repeating any.

The lines of one client in one micro-batch are put in order in memory; ``files_per_batch`` bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sessionflow.functions.logline import file_hour_ms, parse_log_lines
from sessionflow.operators.ordered import hour_marks
from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, WINDOW_MS, window_start
from sessionflow.storage import written_table
from sessionflow.streaming.jobs import FILES_PER_BATCH, LAG_MS, file_stream, state_session
from sessionflow.streaming.store import log

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ADDED = ("ip string, start_ms bigint, session bigint, w_start_ms bigint, url string, place bigint, counts boolean, "
         "last_ts bigint, n_late bigint")


class ArrivalSessions(StatefulProcessor):
    """Adds lines to the session of their client."""

    def __init__(self, gap_ms: int = GAP_MS):
        self.gap = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.session = handle.getValueState("session", "start_ms bigint, last_ts bigint, number bigint, n_lines bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        start, last, number, place = self.session.get() or (None, None, 0, 0)
        added: dict[tuple, list] = {}
        lines = sorted((r.hour, r.line_seq, r.ts_ms, r.w_start_ms, r.late, r.url) for r in rows)
        for _, _, ts, window, late, url in lines:
            if last is None or ts - last > self.gap:
                start, number = ts, number + 1
            last, place = ts, place + 1
            own = added.get((number, window, url))
            if own is None:
                own = added[number, window, url] = [start, place, not late, None, 0]
            if late:
                own[4] += 1
            elif own[3] is None or ts > own[3]:
                own[3] = ts
        self.session.update((start, last, number, place))
        for (session, window, url), (start_ms, first, counts, last_ts, n_late) in added.items():
            yield Row(ip=key[0], start_ms=start_ms, session=session, w_start_ms=window, url=url, place=first, counts=counts,
                      last_ts=last_ts, n_late=n_late)

    def close(self) -> None:
        pass


def run_arrival_sessions(spark: SparkSession, landing: str, out_dir: str, gap_ms: int = GAP_MS, window_ms: int = WINDOW_MS,
                         min_len_ms: int = MIN_LEN_MS, lag_ms: int = LAG_MS,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Kept session pieces (w_start_ms, ip, start_ms, len_ms, n_urls) of all log files that have landed.

    Files must land in the order of their hours. A later call with the same ``out_dir`` goes on where
    this one stopped.
    """
    own = state_session(spark)
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    landed = own.read.option("recursiveFileLookup", "true").parquet(landing)
    hour = file_hour_ms(F.col("log_file")).alias("hour")
    # Written, so that a micro-batch doesn't read all lines again for them.
    marks = written_table(hour_marks(parse_log_lines(landed).where("ok").select(hour, "ts_ms"), lag_ms), "hour-marks")
    lines = (parse_log_lines(file_stream(own, landing, landed.schema, files_per_batch)).where("ok")
             .select("ip", "url", "ts_ms", "line_seq", hour, window_start(F.col("ts_ms"), window_ms).alias("w_start_ms"))
             .join(marks, "hour")
             .withColumn("late", F.coalesce(F.col("w_start_ms") + (window_ms - 1) <= F.col("mark"), F.lit(False))))
    added = lines.groupBy("ip").transformWithState(ArrivalSessions(gap_ms), ADDED, "Append", "None")
    query = (added.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/added")
             .option("checkpointLocation", f"{out_dir}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.schema(ADDED).parquet(f"{out_dir}/added")
    log.warning("%s late lines moved sessions, but count in none", rows.agg(F.sum("n_late")).first()[0] or 0)
    # A URL counts where it came first in its session, unless that line was late.
    urls = (rows.groupBy("ip", "start_ms", "session", "url").agg(F.min_by(F.struct("w_start_ms", "counts"), "place").alias("first"))
            .where("first.counts").groupBy("first.w_start_ms", "ip", "start_ms").agg(F.count("*").alias("n_urls")))
    ends = rows.groupBy("w_start_ms", "ip", "start_ms").agg(F.max("last_ts").alias("last_ts"))
    return (ends.unionByName(urls, allowMissingColumns=True).groupBy("w_start_ms", "ip", "start_ms")
            .agg((F.max("last_ts") - F.col("start_ms")).alias("len_ms"), F.coalesce(F.max("n_urls"), F.lit(0)).alias("n_urls"))
            .where(F.col("len_ms") > min_len_ms))
