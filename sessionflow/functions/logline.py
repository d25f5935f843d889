"""Column expressions that turn raw access-log text into typed values.

All of them are native Spark expressions (regex, timestamp parsing, string
slicing), so they stay inside whole-stage codegen; literal patterns are
compiled once per task, not once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The request-line pattern: 23 characters of time, the client IPv4 before its
# ':port', and the first whitespace-free 'http...' token after a quoted,
# upper-case method. The whole line must match; '.*"' is greedy, so when a user
# agent holds a second quoted request the last one wins. '(?s)' lets '.' match
# any character, so a stray U+2028 or CR inside a line does not end the match.
LOG_LINE_PATTERN = r'(?s)^(.{23})[^ ]* [^ ]* ([0-9.]+):.*"[A-Z]* (http[^ ]*) .*$'

# Time prefix of a line: milliseconds, no zone (the trailing micros and 'Z' are
# not part of the 23 characters).
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Full 27-character time with microseconds and the UTC designator.
LOG_TIME_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

# Full-record pattern: sixteen space-separated fields, request and user agent quoted.
LOG_RECORD_PATTERN = (
    r'(?s)^(\S+) (\S+) (\S+):(\d+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) '
    r'"([^"]*)" "([^"]*)" (\S+) (\S+)$'
)

# Value given to the time, client and URL of a line that does not parse.
UNKNOWN = "unknown"

_MS_PER_HOUR = 3_600_000


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return (files written on Windows)."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def utc_millis(text: Column, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Epoch milliseconds of ``text`` read as UTC wall time; null when invalid.

    Independent of the session time zone: the text is parsed with an explicit
    zero offset appended.
    """
    return F.unix_millis(F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X")))


def zoned_millis(text: Column, tz: str, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Epoch milliseconds of ``text`` read as wall time in zone ``tz``.

    Null when the text is no valid time or when that wall time does not exist in
    ``tz`` (the hour skipped at a spring-forward change). An ambiguous wall time
    (the repeated hour in autumn) takes the earlier instant.
    """
    wall = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))
    instant = F.to_utc_timestamp(wall, tz)
    exists = F.from_utc_timestamp(instant, tz) == wall
    return F.when(exists, F.unix_millis(instant))


def parse_log_lines(lines: DataFrame, value: str = "value", tz: str | None = None) -> DataFrame:
    """Add ``ts_ms, ip, url, ok`` to every line, with one shared fallback.

    A line is good when, after dropping one trailing CR, it wholly matches
    :data:`LOG_LINE_PATTERN` and its first 23 characters are a valid time
    (UTC unless ``tz`` names a zone). A malformed line gets ``0, 'unknown',
    'unknown', false`` in all three columns together, even if part of it would
    parse. One row out per row in; repeated lines stay repeated.
    """
    line = strip_one_cr(F.col(value))
    packed = F.regexp_replace(line, LOG_LINE_PATTERN, "$2 $3 $1")
    # Unpacking a one-element array keeps the optimizer from repeating the match for every column.
    once = lines.withColumn("_packed", F.explode(F.array(packed)))
    matched = F.col("_packed") != line  # a match is always shorter than its line
    part = lambda i: F.get(F.split("_packed", " ", 3), F.lit(i))
    millis = utc_millis(part(2)) if tz in (None, "UTC") else zoned_millis(part(2), tz)
    return (
        once.withColumn("_ts", F.when(matched, millis))
        .withColumn("ok", F.col("_ts").isNotNull())
        .withColumn("ts_ms", F.coalesce("_ts", F.lit(0)).cast("bigint"))
        .withColumn("ip", F.when(F.col("ok"), part(0)).otherwise(F.lit(UNKNOWN)))
        .withColumn("url", F.when(F.col("ok"), part(1)).otherwise(F.lit(UNKNOWN)))
        .drop("_ts", "_packed")
    )


def micros_time(value: Column) -> Column:
    """Timestamp of the first 27 characters (``yyyy-MM-ddTHH:mm:ss.ffffffZ``), null if invalid."""
    return F.try_to_timestamp(F.substring(value, 1, 27), F.lit(LOG_TIME_FORMAT_MICROS))


def offset_seconds(value: Column, mark_utc: str) -> Column:
    """Seconds (micros kept) between a line's 27-character time and ``mark_utc``."""
    mark = F.unix_micros(F.try_to_timestamp(F.lit(mark_utc), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return (F.unix_micros(micros_time(value)) - mark) / F.lit(1e6)


def fixed_width_ip(value: Column, start: int = 43) -> Column:
    """Text from character ``start`` (1-based, code points) up to the next ':' or the end."""
    return F.substring_index(value.substr(F.lit(start), F.lit(1 << 30)), ":", 1)


def file_hour_ms(log_file: Column) -> Column:
    """Epoch ms of the ``<yyyymmdd>T<hh>00Z`` hour written in a log file name."""
    stamp = F.regexp_extract(log_file, r"_(\d{8}T\d{2})00Z", 1)
    return F.unix_millis(F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd'T'HHX")))


def hour_floor_ms(ts_ms: Column) -> Column:
    return ts_ms - F.pmod(ts_ms, F.lit(_MS_PER_HOUR))
