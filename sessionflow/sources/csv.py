"""Header-less CSV files of sessions, averages and engaged clients: written for other systems, read back with checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("sessionflow.csv")

ANY, INTEGER = r"[^,]*", r"-?[0-9]+"
# The fields of a line: name, pattern and type. A field without a name is checked and left out.
SESSION_FIELDS = [("ip", ANY, "string"), ("start_ms", INTEGER, "bigint"), ("len_ms", INTEGER, "bigint"), ("n_urls", INTEGER, "bigint")]
AVERAGE_FIELDS = [("ms", INTEGER, "bigint")]
ENGAGED_FIELDS = [(None, "1", "int"), ("ip", ANY, "string"), ("ms", INTEGER, "bigint")]


def write_average_lines(average: DataFrame, folder: str) -> None:
    """One average length a line."""
    average.select("avg_len_ms").write.mode("overwrite").csv(folder, header=False)


def write_engaged_lines(engaged: DataFrame, folder: str) -> None:
    """Lines of the constant 1, a client and its total time."""
    engaged.select(F.lit(1), "ip", "total_ms").write.mode("overwrite").csv(folder, header=False)


def checked_lines(spark: SparkSession, folder: str, fields: list[tuple[str | None, str, str]]) -> DataFrame:
    """Every line of ``folder`` as ``value``, whether it is ``ok``, and its typed fields, all null if it is not."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    matches = F.col("value").rlike(rf"\A{','.join(pattern for _, pattern, _ in fields)}\z")
    parts = F.split("value", ",", -1)
    typed = {name: F.when(matches, F.get(parts, F.lit(i)).try_cast(kind)) for i, (name, _, kind) in enumerate(fields) if name}
    ok = matches
    for column in typed.values():  # a number may be too large for its type
        ok &= column.isNotNull()
    lines = lines.withColumn("ok", ok)
    return lines.select("value", "ok", *[F.when(F.col("ok"), column).alias(name) for name, column in typed.items()])


def accepted(lines: DataFrame, name: str) -> DataFrame:
    """The fields of the good lines of :func:`checked_lines`. The others are counted and each is reported."""
    rejected = 0
    for row in lines.where("not ok").select("value").toLocalIterator():
        rejected += 1
        log.warning("%s: rejected line %r", name, row.value)
    log.warning("%s: %s lines rejected", name, rejected)
    return lines.where("ok").drop("value", "ok")


def read_sessions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions of a folder: ip, start_ms, len_ms, n_urls."""
    return accepted(checked_lines(spark, folder, SESSION_FIELDS), "sessions")


def read_report_csv(spark: SparkSession, average: str, engaged: str) -> DataFrame:
    """The rows of an average and an engaged folder: output, ip (null for averages), ms."""
    averages = accepted(checked_lines(spark, average, AVERAGE_FIELDS), "average")
    clients = accepted(checked_lines(spark, engaged, ENGAGED_FIELDS), "engaged")
    return (averages.select(F.lit("average").alias("output"), F.lit(None).cast("string").alias("ip"), "ms")
            .unionByName(clients.select(F.lit("engaged").alias("output"), "ip", "ms")))
