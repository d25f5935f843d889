"""A sessions table kept current hour by hour, and the feed of its changes.

Each delivery hour of balancer records is merged once. New requests can only lengthen sessions or join
them, never part them, and they touch no session that ended more than a gap before the oldest
of them. So a merge reads the stored parts of those sessions alone, a part being the
last request for one URL in one window, and stitches the new requests to them.

Hours that wait together are merged by one run, as far as they lie within :data:`FOLD_EVERY` hours, with the changes
of each hour kept apart. The new parts and the changes are written together, to a folder named by its hours
that counts once its write has succeeded. A run that is killed leaves no trace, and a
repeated one writes the same folder again. Every :data:`FOLD_EVERY` hours the parts of all hours are
folded into one folder, so a merge never reads more than so many.

The sessions table is what the changes add up to: the last change of each key.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, WINDOW_MS, window_start
from sessionflow.sources import tables
from sessionflow.storage import new_run_dir

FOLD_EVERY = 72
KEY = ("ip", "start_ms", "w_start_ms")
PARTS = "ip string, start_ms bigint, end_ms bigint, w_start_ms bigint, url string, last_ts bigint, version bigint"
CHANGES = ("hour timestamp, change string, w_start_ms bigint, ip string, start_ms bigint, len_ms bigint, n_urls bigint, "
           "old_len_ms bigint, old_n_urls bigint, version bigint")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Stands for all hours merged before.
STORED = -1


def delivery_hour() -> Column:
    return F.floor(F.unix_seconds("delivered_at") / 3600)


def _name(hours: tuple[int, ...]) -> str:
    """A folder name for ``hours``: the first one, and a bit for each hour from it on that is among them."""
    return f"version={hours[0]}-{sum(1 << hour - hours[0] for hour in hours):x}"


def _hours(name: str) -> tuple[int, ...]:
    """The hours in a name given by :func:`_name`."""
    first, _, bits = name.removeprefix("version=").partition("-")
    return tuple(int(first) + i for i, bit in enumerate(reversed(f"{int(bits or '1', 16):b}")) if bit == "1")


class SessionTable:
    """The sessions table in ``folder``. A version is a delivery hour, counted in hours since the epoch."""

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = GAP_MS, window_ms: int = WINDOW_MS,
                 min_len_ms: int = MIN_LEN_MS):
        self.spark, self.folder = spark, folder
        self.gap, self.window, self.min_len = gap_ms, window_ms, min_len_ms

    def _runs(self, name: str) -> list[tuple[int, ...]]:
        """The hours of each complete folder under ``name``, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/version=*/_SUCCESS")
        done = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(_hours(status.getPath().getParent().getName()) for status in done or [])

    def versions(self, name: str = "merged") -> list[int]:
        """The hours whose folders under ``name`` are complete, in order."""
        return sorted(hour for run in self._runs(name) for hour in run)

    def _path(self, run: tuple[int, ...], name: str = "merged") -> str:
        return f"{self.folder}/{name}/{_name(run)}"

    def _read(self, kind: str, folded: int, merged: list[tuple[int, ...]]) -> DataFrame:
        """The rows of one kind in the folder of the folded hour, if any, and in those of merged hours."""
        schema = PARTS if kind == "part" else CHANGES
        paths = [self._path((folded,), "folded")] if folded >= 0 else []
        paths += [self._path(run) for run in merged]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, kind string").parquet(*paths).where(F.col("kind") == kind).drop("kind")

    def _parts(self, before: int, since_ms: int | None = None) -> DataFrame:
        """The newest parts of the sessions that hours before ``before`` left, ended at ``since_ms`` or later."""
        base = max((v for v in self.versions("folded") if v < before), default=-1)
        parts = self._read("part", base, [run for run in self._runs("merged") if base < run[-1] < before])
        if since_ms is not None:
            parts = parts.where(F.col("end_ms") >= since_ms)
        newest = parts.groupBy("ip", "start_ms").agg(F.max("version").alias("version"))
        # A session that has moved or been joined leaves a part without a window in its place.
        return parts.join(newest, ["ip", "start_ms", "version"]).where("w_start_ms is not null").drop("version")

    def _stitched(self, spans: DataFrame, *within: str) -> DataFrame:
        """``spans`` in order of time, each with the start and end of the session that it opens or goes on with."""
        by_time = Window.partitionBy("ip", *within).orderBy("first", "last")
        reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("first") - reached > self.gap, F.lit(True))
        return (spans.withColumn("opens", opens)
                .withColumn("start_ms", F.max(F.when(F.col("opens"), F.col("first"))).over(by_time)).drop("opens")
                .withColumn("end_ms", F.max("last").over(Window.partitionBy("ip", *within, "start_ms"))))

    def _placed(self, old: DataFrame, requests: DataFrame) -> DataFrame:
        """Stored parts and new requests with each session that they belong to after one of the merged hours.

        A row is in the session from the hour ``since`` on, and until the hour ``gone`` joins the session to an earlier
        one. So a long session has a row for each URL and hour, not one for each URL and pair of hours.
        """
        new = (requests.groupBy("ip", F.floor(F.col("ts_ms") / self.gap).alias("of"), "version", "url",
                                window_start(F.col("ts_ms"), self.window).alias("w_start_ms"))
               .agg(F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts")))

        # Stored sessions and runs of new requests, joined to what they make up after the last hour.
        spans = (old.groupBy("ip", F.col("start_ms").alias("of")).agg(F.max("end_ms").alias("last"))
                 .select("ip", "of", F.lit(STORED).cast("bigint").alias("version"), F.col("of").alias("first"), "last")
                 .unionByName(new.groupBy("ip", "of", "version").agg(F.min("first_ts").alias("first"), F.max("last_ts").alias("last"))))
        touching = F.sort_array(F.collect_set("version").over(Window.partitionBy("ip", "joined_ms")))
        joined = (self._stitched(spans).withColumnRenamed("start_ms", "joined_ms").drop("end_ms")
                  .withColumn("hours", touching).where(F.element_at("hours", -1) > STORED))
        # The same spans after each hour that touched them, which holds until the next such hour.
        states = (joined.withColumn("at", F.explode(F.filter("hours", lambda hour: hour >= F.col("version"))))
                  .withColumn("until", F.get("hours", F.array_position("hours", F.col("at")).cast("int"))).drop("hours"))
        stays = (self._stitched(states, "joined_ms", "at").groupBy("ip", "of", "version", "start_ms")
                 .agg(F.min("at").alias("since"), F.max(F.struct("at", "until", "end_ms")).alias("end"))
                 .select("ip", "of", "version", "start_ms", "since", F.col("end.until").alias("gone"), "end.end_ms"))
        held = (old.select("ip", F.col("start_ms").alias("of"), F.lit(STORED).cast("bigint").alias("version"), "w_start_ms", "url", "last_ts")
                .unionByName(new.drop("first_ts")))
        return held.join(stays, ["ip", "of", "version"])

    def merge(self, records: DataFrame, hours: list[int]) -> None:
        """Merges the ``records`` delivered in ``hours``, none of which is in the table yet, one hour after the other.

        All hours share one plan. A session is looked at as it was after each hour that touched it.
        """
        requests = tables.table_requests(records, extra=("delivered_at",)).withColumn("version", delivery_hour())
        oldest = requests.agg(F.min("ts_ms")).first()[0]
        placed = self._placed(self._parts(hours[0], (oldest or 0) - self.gap), requests)
        parts = (placed.where("gone is null").groupBy("ip", "start_ms", "end_ms", "w_start_ms", "url")
                 .agg(F.max("last_ts").alias("last_ts")))
        gone = placed.where(F.col("gone").isNotNull() & (F.col("since") == STORED)).select("ip", "start_ms", "end_ms").distinct()

        last = F.lit(hours[-1]).cast("bigint")
        rows = (parts.unionByName(gone, allowMissingColumns=True)
                .withColumns({"version": last, "kind": F.lit("part")})
                .unionByName(self._changes(placed).withColumn("kind", F.lit("change")), allowMissingColumns=True))
        rows.write.mode("overwrite").parquet(self._path(tuple(hours)))
        if len(self.versions()) % FOLD_EVERY == 0:
            (self._parts(hours[-1] + 1).withColumns({"version": last, "kind": F.lit("part")})
             .sortWithinPartitions("end_ms").write.mode("overwrite").parquet(self._path((hours[-1],), "folded")))

    def _changes(self, placed: DataFrame) -> DataFrame:
        """Kept session pieces that an hour made differ from what they were before it, with their old and new values."""
        # A URL counts in the first window of its session that holds it. A late request can bring it to an earlier one.
        per_url = Window.partitionBy("ip", "start_ms", "url")
        earlier = F.min("since").over(per_url.orderBy("w_start_ms").rangeBetween(Window.unboundedPreceding, -1))
        is_first = ~F.lag("w_start_ms").over(per_url.orderBy("w_start_ms", "since")).eqNullSafe(F.col("w_start_ms"))
        counts = F.col("is_first") & F.coalesce(F.col("earlier") > F.col("since"), F.lit(True))
        comes = F.struct(F.col("since").alias("at"), counts.cast("bigint").alias("urls"), "last_ts")
        leaves = F.struct(F.col("earlier").alias("at"), F.lit(-1).cast("bigint").alias("urls"), "last_ts")
        steps = F.when(counts & F.col("earlier").isNotNull(), F.array(comes, leaves)).otherwise(F.array(comes))
        by_hour = Window.partitionBy(*KEY).orderBy("at")
        pieces = (placed.withColumns({"earlier": earlier, "is_first": is_first}).select(*KEY, "gone", F.inline(steps))
                  .groupBy(*KEY, "gone", "at").agg(F.sum("urls").alias("urls"), F.max("last_ts").alias("last_ts"))
                  .select(*KEY, "at", F.coalesce(F.lead("at").over(by_hour), "gone").alias("until"),
                          (F.max("last_ts").over(by_hour) - F.col("start_ms")).alias("len_ms"),
                          F.sum("urls").over(by_hour).alias("n_urls"))
                  .where(F.col("len_ms") > self.min_len))
        # Each is new in its hour and old in the next one that touched the session.
        sides = F.array(F.struct(F.col("at").alias("version"), F.lit(True).alias("is_new")),
                        F.struct(F.col("until").alias("version"), F.lit(False).alias("is_new")))
        value = lambda name, is_new: F.max(F.when(F.col("is_new") == is_new, F.col(name)))
        change = (F.when(F.col("old_len_ms").isNull(), "insert").when(F.col("len_ms").isNull(), "delete").otherwise("update"))
        differs = ~(F.struct("len_ms", "n_urls").eqNullSafe(F.struct("old_len_ms", "old_n_urls")))
        return (pieces.select(*KEY, "len_ms", "n_urls", F.inline(sides)).where(F.col("version") > STORED)
                .groupBy(*KEY, "version").agg(*[value(name, is_new).alias(f"{prefix}{name}") for prefix, is_new in (("", True), ("old_", False))
                                                for name in ("len_ms", "n_urls")])
                .where(differs).withColumns({"change": change, "hour": F.timestamp_seconds(F.col("version") * 3600)}))

    def merge_deliveries(self, records: DataFrame) -> None:
        """Merges every delivery hour of ``records`` that is not in the table yet, in order of time."""
        done = set(self.versions())
        found = records.select(delivery_hour().alias("hour")).distinct().orderBy("hour").collect()  # a row per hour
        waiting = [row.hour for row in found if row.hour not in done]
        while waiting:
            room = FOLD_EVERY - len(done) % FOLD_EVERY
            stop = min([waiting[0] + FOLD_EVERY, *(hour for hour in done if hour > waiting[0])])
            hours = [hour for hour in waiting[:room] if hour < stop]
            start, end = (F.lit(_EPOCH + timedelta(hours=hour)) for hour in (hours[0], hours[-1] + 1))
            self.merge(records.where((F.col("delivered_at") >= start) & (F.col("delivered_at") < end)), hours)
            done.update(hours)
            waiting = waiting[len(hours):]

    def changes(self) -> DataFrame:
        """The feed: one row per session piece that an hour added, changed or removed."""
        return self._read("change", -1, self._runs("merged")).drop("version")

    def sessions(self) -> DataFrame:
        """The kept session pieces after the last merged hour."""
        last = F.max_by(F.struct("len_ms", "n_urls"), "hour").alias("last")
        return (self.changes().groupBy(*KEY).agg(last).where("last.len_ms is not null")
                .select("w_start_ms", "ip", "start_ms", "last.*"))


def merged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept session pieces of the balancer records, merged hour by hour as they were delivered."""
    table = SessionTable(spark, new_run_dir(spark, "session-table"))
    table.merge_deliveries(tables.lb_requests(spark, data_dir))
    return table.sessions()


def session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which session pieces each delivery hour of the balancer records adds, changes or removes."""
    table = SessionTable(spark, new_run_dir(spark, "session-table"))
    table.merge_deliveries(tables.lb_requests(spark, data_dir))
    return table.changes()
