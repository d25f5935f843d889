"""Scans in arrival order (by a unique, increasing ``seq``) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key on one
task; a proxy sending a third of the log would then sort on one core. Here rows
are cut into ``seq`` ranges of ``seq_bucket`` rows first:

1. inside each ``(key, seq range)`` a window computes the local answer (the
   previous row, a running maximum, the last session opening), bounded by the
   range size whatever the key;
2. one summary row per ``(key, range)`` carries what the next range needs
   (last time, largest time, open session), and a window over those summaries,
   ordered by range, passes it forward;
3. the carried value is joined back on ``(key, range)``, one summary row per
   key on that side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators.sessions import GAP_MS, MIN_LEN_MS, WINDOW_MS, window_start

# Rows per seq range: bounds the sort of one window partition.
SEQ_BUCKET = 1 << 20


def _keys(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _ranged(rows: DataFrame, seq: str, seq_bucket: int) -> DataFrame:
    return rows.withColumn("_k", F.floor(F.col(seq) / F.lit(int(seq_bucket))).cast("bigint"))


def _part(keys: list[str], *more: str):
    cols = keys + list(more)
    return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))


def order_profile(rows: DataFrame, keys: str | Sequence[str] | None, ts: str, seq: str,
                  seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per row in ``seq`` order: how it compares with the rows before it.

    Adds ``_behind`` = (largest ``ts`` among earlier rows of the key) - ``ts``
    (null for the key's first row) and ``_below_prev`` = ``ts`` is below the
    previous row's ``ts``. ``keys=None`` treats the whole table as one sequence.
    """
    keys = _keys(keys)
    r = _ranged(rows, seq, seq_bucket)
    w = _part(keys, "_k").orderBy(seq)
    r = (r.withColumn("_prev", F.lag(ts).over(w))
         .withColumn("_prev_max", F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    ranges = r.groupBy(*keys, "_k").agg(F.max_by(ts, seq).alias("_last"), F.max(ts).alias("_max"))
    wk = _part(keys).orderBy("_k")
    ranges = (ranges.withColumn("_carry_last", F.lag("_last").over(wk))
              .withColumn("_carry_max", F.max("_max").over(wk.rowsBetween(Window.unboundedPreceding, -1)))
              .select(*keys, "_k", "_carry_last", "_carry_max"))
    joined = r.join(ranges, keys + ["_k"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_last"))
    earlier_max = F.greatest(F.col("_prev_max"), F.col("_carry_max"))
    return (joined.withColumn("_below_prev", F.coalesce(F.col(ts) < prev, F.lit(False)))
            .withColumn("_behind", earlier_max - F.col(ts))
            .drop("_prev", "_prev_max", "_carry_last", "_carry_max", "_k"))


def disorder_by_key(rows: DataFrame, keys: str | Sequence[str], ts: str, seq: str,
                    seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per key: ``first_ts`` (at the smallest seq), ``count_disorder`` (rows below the
    previous row), ``count``. Needs only range summaries, no join back."""
    keys = _keys(keys)
    r = _ranged(rows, seq, seq_bucket)
    w = _part(keys, "_k").orderBy(seq)
    r = r.withColumn("_dis", F.coalesce(F.col(ts) < F.lag(ts).over(w), F.lit(False)).cast("bigint"))
    ranges = r.groupBy(*keys, "_k").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_dis").alias("_nd"),
        F.min_by(ts, seq).alias("_first"), F.max_by(ts, seq).alias("_last"))
    wk = _part(keys).orderBy("_k")
    ranges = ranges.withColumn(
        "_cross", F.coalesce(F.col("_first") < F.lag("_last").over(wk), F.lit(False)).cast("bigint"))
    return ranges.groupBy(*keys).agg(
        F.min_by("_first", "_k").alias("first_ts"),
        (F.sum("_nd") + F.sum("_cross")).cast("bigint").alias("count_disorder"),
        F.sum("_n").cast("bigint").alias("count"))


def arrival_pieces(requests: DataFrame, keys: str | Sequence[str] = "ip", ts: str = "ts_ms",
                   seq: str = "line_seq", url: str = "url", gap_ms: int = GAP_MS,
                   window_ms: int = WINDOW_MS, min_len_ms: int | None = MIN_LEN_MS,
                   seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Session pieces with requests taken in arrival (``seq``) order.

    A request opens a session when it is the key's first or when its time minus
    the previous request's time exceeds ``gap_ms``; a step back in time stays in
    the session, so a length can be negative. Pieces are per request window;
    sessions of one key with equal start and window merge into one row (longest
    length, URL counts summed). ``n_urls`` counts URLs first seen in the session,
    in arrival order, inside the piece.
    """
    keys = _keys(keys)
    gap = F.lit(int(gap_ms))
    r = _ranged(requests, seq, seq_bucket)
    w = _part(keys, "_k").orderBy(seq)
    opening = F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"))
    r = (r.withColumn("_prev", F.lag(ts).over(w))
         .withColumn("_open", F.col("_prev").isNotNull() & ((F.col(ts) - F.col("_prev")) > gap))
         .withColumn("_local", F.last(F.when(F.col("_open"), opening), ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ranges = r.groupBy(*keys, "_k").agg(
        F.min_by(opening, seq).alias("_first"), F.max_by(ts, seq).alias("_last"),
        F.max_by("_local", seq).alias("_tail"))
    wk = _part(keys).orderBy("_k")
    ranges = (ranges.withColumn("_prev_last", F.lag("_last").over(wk))
              .withColumn("_first_opens", F.col("_prev_last").isNull()
                          | ((F.col("_first.t") - F.col("_prev_last")) > gap))
              .withColumn("_end", F.coalesce(F.col("_tail"), F.when(F.col("_first_opens"), F.col("_first"))))
              .withColumn("_carry", F.last("_end", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1)))
              .select(*keys, "_k", "_first", "_first_opens", "_carry"))
    s = r.join(ranges, keys + ["_k"]).withColumn(
        "_sess", F.coalesce(F.col("_local"), F.when(F.col("_first_opens"), F.col("_first")), F.col("_carry")))
    s = s.select(*keys, ts, seq, url, F.col("_sess.t").alias("start_ms"), F.col("_sess.s").alias("_sid"),
                 window_start(F.col(ts), window_ms).alias("w_start_ms"))
    lens = s.groupBy(*keys, "_sid", "start_ms", "w_start_ms").agg(
        (F.max(ts) - F.col("start_ms")).alias("len_ms"))
    first = s.groupBy(*keys, "_sid", url).agg(F.min_by("w_start_ms", seq).alias("w_start_ms"))
    urls = first.groupBy(*keys, "_sid", "w_start_ms").agg(F.count(F.lit(1)).alias("n_urls"))
    per_session = lens.join(urls, [*keys, "_sid", "w_start_ms"], "left")
    pieces = per_session.groupBy("w_start_ms", *keys, "start_ms").agg(
        F.max("len_ms").alias("len_ms"), F.sum(F.coalesce(F.col("n_urls"), F.lit(0))).alias("n_urls"))
    if min_len_ms is not None:
        pieces = pieces.where(F.col("len_ms") > F.lit(int(min_len_ms)))
    return pieces.select(F.col("w_start_ms").cast("bigint"), *keys, F.col("start_ms").cast("bigint"),
                         F.col("len_ms").cast("bigint"), F.col("n_urls").cast("bigint"))


def behind_counts(profiled: DataFrame, thresholds: Sequence[int], name: str = "lag_ms") -> DataFrame:
    """For each threshold L: rows with ``_behind > L`` and the largest ``_behind - L``.

    ``thresholds`` is a short list of parameter values, so each becomes one
    conditional aggregate of a single pass; the result has one row per value.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_requests")]
    for i, lag in enumerate(thresholds):
        over = F.col("_behind") > F.lit(int(lag))
        aggs.append(F.count(F.when(over, 1)).alias(f"_n{i}"))
        aggs.append(F.max(F.when(over, F.col("_behind") - F.lit(int(lag)))).alias(f"_m{i}"))
    one = profiled.agg(*aggs)
    rows = [F.struct(F.lit(int(lag)).cast("bigint").alias(name), F.col(f"_n{i}").alias("n_behind"),
                     F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("bigint").alias("max_behind_ms"))
            for i, lag in enumerate(thresholds)]
    return (one.select("n_requests", F.explode(F.array(*rows)).alias("r"))
            .select(F.col(f"r.{name}"), F.col("n_requests").cast("bigint"),
                    F.col("r.n_behind").cast("bigint").alias("n_behind"), F.col("r.max_behind_ms")))


def hour_marks(requests: DataFrame, lag_ms: int) -> DataFrame:
    """The watermark (hour, mark) of each hour of ``requests`` (hour, ts_ms): the largest time of earlier hours less the lag.

    Only a table with one row per hour is put in order.
    """
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return (requests.groupBy("hour").agg(F.max("ts_ms").alias("largest"))
            .select("hour", (F.max("largest").over(earlier) - lag_ms).alias("mark")))
