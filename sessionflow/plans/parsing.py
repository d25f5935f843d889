"""Log-load jobs: parsing, validation, quarantine, typed records and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions import logline
from sessionflow.plans import common
from sessionflow.sources import tables

# Start of the log's first hour; offsets in seconds are measured from it.
LOG_MARK_UTC = "2026-03-05T06:00:00Z"

# Lines the disorder study samples from the head of the log.
PREFIX_LINES = 20001


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as ``line_seq, ts_ms, ip, url, ok``; malformed lines share one fallback."""
    return common.parsed_lines(spark, data_dir).select("line_seq", "ts_ms", "ip", "url", "ok")


def parse_log_lines_zone(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Like :func:`parse_log_lines`, with the time read as wall time in ``tz``."""
    parsed = logline.parse_log_lines(tables.log_lines(spark, data_dir), tz=tz)
    return parsed.select("line_seq", "ts_ms", "ok")


def malformed_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all lines, good lines and malformed lines of the load."""
    p = common.parsed_lines(spark, data_dir)
    return p.agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                 F.count(F.when(F.col("ok"), 1)).cast("bigint").alias("n_good"),
                 F.count(F.when(~F.col("ok"), 1)).cast("bigint").alias("n_malformed"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line, unchanged, with where it came from."""
    p = common.parsed_lines(spark, data_dir)
    return p.where(~F.col("ok")).select("line_seq", "log_file", "line_no", "value")


def file_line_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, malformed lines, time range of good lines, first seq, last line number."""
    p = common.parsed_lines(spark, data_dir)
    good_ts = F.when(F.col("ok"), F.col("ts_ms"))
    return p.groupBy("log_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(~F.col("ok"), 1)).cast("bigint").alias("n_malformed"),
        F.min(good_ts).alias("min_ts_ms"), F.max(good_ts).alias("max_ts_ms"),
        F.min("line_seq").alias("first_line_seq"), F.max("line_no").alias("max_line_no"))


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines by whole hours between the hour named in their file and their request hour."""
    p = common.parsed_lines(spark, data_dir).where("ok")
    late = ((logline.file_hour_ms(F.col("log_file")) - logline.hour_floor_ms(F.col("ts_ms"))) / 3_600_000)
    return p.withColumn("late_h", F.floor(late).cast("bigint")).groupBy("late_h").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.countDistinct("ip").cast("bigint").alias("n_ips"))


def dedup_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line text: the delivery with the smallest ``line_seq``.

    Grouping by the text aggregates map-side, so a text repeated millions of times
    (the empty line) is combined before the shuffle.
    """
    lines = tables.log_lines(spark, data_dir)
    first = lines.groupBy("value").agg(F.min(F.struct("line_seq", "log_file", "line_no")).alias("f"))
    return first.select("f.line_seq", "f.log_file", "f.line_no", "value")


def line_offset_seconds(spark: SparkSession, data_dir: str, mark_utc: str = LOG_MARK_UTC) -> DataFrame:
    """Seconds from the mark for every line with a valid 27-character time (micros kept)."""
    lines = tables.log_lines(spark, data_dir)
    return lines.select("line_seq", logline.offset_seconds(F.col("value"), mark_utc).alias("ts_s")) \
        .where(F.col("ts_s").isNotNull())


def fixed_width_ip_slice(spark: SparkSession, data_dir: str, start: int = 43) -> DataFrame:
    """The address cut by fixed position from lines of at least ``start`` characters."""
    lines = tables.log_lines(spark, data_dir)
    return lines.where(F.length("value") >= start).select(
        "line_seq", logline.fixed_width_ip(F.col("value"), start).alias("ip"))


def disorder_prefix_sample(spark: SparkSession, data_dir: str, n: int = PREFIX_LINES) -> DataFrame:
    """The ``n`` lines with the smallest ``line_seq``: a top-n, kept per task before one merge."""
    return tables.log_lines(spark, data_dir).orderBy("line_seq").limit(n)


def _records_of(lines: DataFrame) -> DataFrame:
    """Lines that wholly match the sixteen-field record layout, typed; ``_ok`` marks them."""
    line = logline.strip_one_cr(F.col("value"))
    # One match per line: the fields without blanks first, then the two quoted ones, which hold no quote.
    bare = [i for i in range(1, 17) if i not in (13, 14)]
    packed = F.regexp_replace(line, logline.LOG_RECORD_PATTERN, " ".join(f"${i}" for i in bare) + ' $13"$14"')
    # Unpacking a one-element array keeps the optimizer from repeating the match for every column.
    once = lines.withColumn("_packed", F.explode(F.array(packed)))
    parts = F.split("_packed", " ", len(bare) + 1)
    split = once.select("*", (F.col("_packed") != line).alias("_m"), F.explode(F.array(parts)).alias("_parts"))
    quoted = F.split(F.get("_parts", F.lit(len(bare))), '"', 3)
    texts = {i: F.get("_parts", F.lit(at)) for at, i in enumerate(bare)} | {13: F.get(quoted, F.lit(0)), 14: F.get(quoted, F.lit(1))}

    def num(i: int, typ: str) -> F.Column:
        return F.expr(f"try_cast(_g{i} AS {typ})")

    fields = split.select("*", *[F.when(F.col("_m"), text).alias(f"_g{i}") for i, text in texts.items()])
    ts = F.try_to_timestamp(F.col("_g1"), F.lit(logline.LOG_TIME_FORMAT_MICROS))
    rec = fields.select(
        "line_seq", "log_file", "line_no", "value", F.col("_m"),
        ts.alias("ts"), F.col("_g2").alias("lb_name"), F.col("_g3").alias("client_ip"),
        num(4, "INT").alias("client_port"),
        F.when(F.col("_g5") != "-", F.col("_g5")).alias("backend"),
        num(6, "DOUBLE").alias("request_time"), num(7, "DOUBLE").alias("backend_time"),
        num(8, "DOUBLE").alias("response_time"), num(9, "INT").alias("lb_status"), num(10, "INT").alias("backend_status"),
        num(11, "BIGINT").alias("received_bytes"), num(12, "BIGINT").alias("sent_bytes"),
        F.col("_g13").alias("request"), F.col("_g14").alias("user_agent"),
        F.col("_g15").alias("ssl_cipher"), F.col("_g16").alias("ssl_protocol"),
        (F.col("_g9") == "-").alias("_no_lb_status"), (F.col("_g10") == "-").alias("_no_backend_status"))
    numbers_ok = (F.col("client_port").isNotNull() & F.col("request_time").isNotNull()
                  & F.col("backend_time").isNotNull() & F.col("response_time").isNotNull()
                  & (F.col("lb_status").isNotNull() | F.col("_no_lb_status"))
                  & (F.col("backend_status").isNotNull() | F.col("_no_backend_status"))
                  & F.col("received_bytes").isNotNull() & F.col("sent_bytes").isNotNull())
    parts = F.split(F.col("request"), " ", -1)
    three = F.size(parts) == 3
    return rec.withColumn("_ok", F.coalesce(F.col("_m") & F.col("ts").isNotNull() & numbers_ok, F.lit(False))) \
        .withColumn("method", F.when(three, parts[0])) \
        .withColumn("url", F.when(three, parts[1])) \
        .withColumn("protocol", F.when(three, parts[2])) \
        .drop("_m", "_no_lb_status", "_no_backend_status")


RECORD_COLUMNS = ["line_seq", "ts", "lb_name", "client_ip", "client_port", "backend", "request_time",
                  "backend_time", "response_time", "lb_status", "backend_status", "received_bytes",
                  "sent_bytes", "request", "user_agent", "ssl_cipher", "ssl_protocol", "method", "url",
                  "protocol"]


def log_lines_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is a full access-log record, split into all its typed fields."""
    return _records_of(tables.log_lines(spark, data_dir)).where("_ok").select(*RECORD_COLUMNS)


def records_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and the lines that are not records (unchanged), from one parse."""
    r = _records_of(lines)
    return r.where("_ok").select(*RECORD_COLUMNS), r.where(~F.col("_ok")).select(
        "line_seq", "log_file", "line_no", "value")
