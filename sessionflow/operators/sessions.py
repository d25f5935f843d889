"""Inactivity-gap sessions, computed so that hot keys never land on one task.

A request opens a session when it is the key's first or when it comes more than
``gap_ms`` after the previous request (a pause of exactly ``gap_ms`` stays in the
session). Requests are ordered by ``(ts_ms, seq)``.

Plan, in two levels:

1. **Runs.** Requests are bucketed by ``ts_ms div gap_ms`` (and by tumbling window
   when pieces are wanted). Two requests in one bucket are less than a gap apart,
   so every ``(key, bucket)`` is one unbroken run. Runs come from a plain
   ``groupBy`` with map-side partial aggregation: a proxy that sends a third of
   all traffic is combined on every map task before anything crosses the shuffle.
2. **Stitch.** Runs of a key are ordered in time and joined when the pause between
   them is at most the gap. This window is partitioned by key, but a key has at
   most one run per bucket, so its size grows with the time span, not with the
   number of requests (8 days at 15 minutes is under 800 rows for any client).

Per-request answers join the stitched runs back on ``(key, bucket)``; that join
has one row per key on the small side, so adaptive execution can split a hot
bucket on the large side (skew join) or broadcast the small side when its
measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Defaults of the session rules: 15 minute inactivity gap, 120 hour tumbling
# windows aligned to the epoch, sessions kept when strictly longer than 1 s.
GAP_MS = 900_000
WINDOW_MS = 432_000_000
MIN_LEN_MS = 1_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_start(ts: Column, window_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts`` (ms)."""
    return ts - F.pmod(ts, F.lit(int(window_ms)))


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner",
            null_safe: bool = False) -> DataFrame:
    """Equi-join on ``cols``; with ``null_safe`` a null key matches a null key."""
    if not null_safe:
        return left.join(right, list(cols), how)
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(*[f"__r_{c}" for c in cols])


def _bucket_ms(gap_ms: int) -> int:
    # Requests in one bucket differ by at most bucket - 1 <= gap, so a bucket is one run.
    return max(int(gap_ms), 1)


def _run_key(keys: list[str], window_ms: int | None) -> list[str]:
    return keys + ["_b"] + (["w_start_ms"] if window_ms else [])


def _with_buckets(requests: DataFrame, ts: str, gap_ms: int, window_ms: int | None) -> DataFrame:
    out = requests.withColumn("_b", F.floor(F.col(ts) / F.lit(_bucket_ms(gap_ms))).cast("bigint"))
    if window_ms:
        out = out.withColumn("w_start_ms", window_start(F.col(ts), window_ms))
    return out


def stitched_runs(requests: DataFrame, keys: str | Sequence[str], ts: str = "ts_ms",
                  gap_ms: int = GAP_MS, window_ms: int | None = None,
                  extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per run: ``keys, _b, [w_start_ms], first_ts, last_ts, n, start_ms``.

    ``start_ms`` is the time of the request that opened the run's session.
    ``extra_aggs`` are further aggregates computed per run.
    """
    keys = _keys(keys)
    rk = _run_key(keys, window_ms)
    runs = (
        _with_buckets(requests, ts, gap_ms, window_ms)
        .groupBy(*rk)
        .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("n"), *extra_aggs)
    )
    return stitched(runs, keys, gap_ms)


def stitched(runs: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """``runs`` with the ``start_ms`` of the session each belongs to."""
    by_time = Window.partitionBy(*keys).orderBy("first_ts")
    opened = F.lag("last_ts").over(by_time)
    return (
        runs.withColumn("_prev_last", opened)
        .withColumn("_opens", F.col("_prev_last").isNull() | ((F.col("first_ts") - F.col("_prev_last")) > F.lit(int(gap_ms))))
        .withColumn("start_ms", F.max(F.when(F.col("_opens"), F.col("first_ts")))
                    .over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("_prev_last", "_opens")
    )


def assign_sessions(requests: DataFrame, keys: str | Sequence[str], ts: str = "ts_ms",
                    gap_ms: int = GAP_MS, window_ms: int | None = None,
                    null_safe: bool = False) -> DataFrame:
    """Every request with the ``start_ms`` of its session (and ``w_start_ms`` if windowed)."""
    keys = _keys(keys)
    rk = _run_key(keys, window_ms)
    runs = stitched_runs(requests, keys, ts, gap_ms, window_ms).select(*rk, "start_ms")
    return join_on(_with_buckets(requests, ts, gap_ms, window_ms), runs, rk, null_safe=null_safe).drop("_b")


def _url_first_window(url_runs: DataFrame, runs: DataFrame, keys: list[str], url: str,
                      window_ms: int, null_safe: bool) -> DataFrame:
    """Per (key, start_ms, w_start_ms): how many URLs were first seen in that piece."""
    rk = _run_key(keys, window_ms)
    with_start = join_on(url_runs, runs.select(*rk, "start_ms"), rk, null_safe=null_safe)
    first = with_start.groupBy(*keys, "start_ms", url).agg(F.min("w_start_ms").alias("w_start_ms"))
    return first.groupBy(*keys, "start_ms", "w_start_ms").agg(F.count(F.lit(1)).alias("n_urls"))


def session_pieces(requests: DataFrame, keys: str | Sequence[str] = "ip", ts: str = "ts_ms",
                   url: str = "url", gap_ms: int = GAP_MS, window_ms: int = WINDOW_MS,
                   min_len_ms: int | None = MIN_LEN_MS, null_safe: bool = False,
                   with_urls: bool = True) -> DataFrame:
    """Sessions split at tumbling-window edges: one row per ``(key, start_ms, w_start_ms)``.

    Every request is grouped by its own window, so a session crossing an edge gives
    one piece per window, all with the session's ``start_ms``. ``len_ms`` is the
    piece's last time minus the session start; ``n_urls`` counts the URLs first
    seen in the session inside that piece (a later piece only counts URLs new to
    the session). Pieces with ``len_ms <= min_len_ms`` are dropped (none when
    ``min_len_ms`` is None). ``with_urls=False`` skips the URL count (``n_urls`` 0).
    """
    keys = _keys(keys)
    rk = _run_key(keys, window_ms)
    # One pass over the requests: runs and URLs both come from what is grouped here.
    per_url = (_with_buckets(requests, ts, gap_ms, window_ms).groupBy(*rk, *([url] if with_urls else []))
               .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))
    runs = stitched(per_url.groupBy(*rk).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")),
                     keys, gap_ms)
    lens = runs.groupBy(*keys, "start_ms", "w_start_ms").agg(
        (F.max("last_ts") - F.col("start_ms")).alias("len_ms"))
    if min_len_ms is not None:
        lens = lens.where(F.col("len_ms") > F.lit(int(min_len_ms)))
    if not with_urls:
        return lens.select(F.col("w_start_ms").cast("bigint"), *keys, F.col("start_ms").cast("bigint"),
                           F.col("len_ms").cast("bigint"), F.lit(0).cast("bigint").alias("n_urls"))
    urls = _url_first_window(per_url.select(*rk, url), runs, keys, url, window_ms, null_safe)
    pieces = join_on(lens, urls, [*keys, "start_ms", "w_start_ms"], how="left", null_safe=null_safe)
    return pieces.select(
        F.col("w_start_ms").cast("bigint"), *keys, F.col("start_ms").cast("bigint"),
        F.col("len_ms").cast("bigint"), F.coalesce(F.col("n_urls"), F.lit(0)).cast("bigint").alias("n_urls"))


def gap_sessions(requests: DataFrame, keys: str | Sequence[str] = "ip", ts: str = "ts_ms",
                 url: str | None = "url", gap_ms: int = GAP_MS, null_safe: bool = False,
                 extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Whole sessions, not split at windows and not filtered.

    Columns: ``keys, start_ms, end_ms, len_ms, n_requests`` and, when ``url`` is
    given, ``n_urls`` (distinct URLs, exact strings). ``extra_aggs`` are computed
    per run and must be re-aggregatable by ``sum`` (counts).
    """
    keys = _keys(keys)
    rk = _run_key(keys, None)
    runs = stitched_runs(requests, keys, ts, gap_ms, None, extra_aggs)
    extra = [c for c in runs.columns if c not in {*rk, "first_ts", "last_ts", "n", "start_ms"}]
    sessions = runs.groupBy(*keys, "start_ms").agg(
        F.max("last_ts").alias("end_ms"), F.sum("n").alias("n_requests"),
        *[F.sum(c).alias(c) for c in extra])
    sessions = sessions.withColumn("len_ms", F.col("end_ms") - F.col("start_ms"))
    if url is not None:
        url_runs = _with_buckets(requests, ts, gap_ms, None).select(*rk, url).distinct()
        with_start = join_on(url_runs, runs.select(*rk, "start_ms"), rk, null_safe=null_safe)
        n_urls = (with_start.select(*keys, "start_ms", url).distinct()
                  .groupBy(*keys, "start_ms").agg(F.count(F.lit(1)).alias("n_urls")))
        sessions = join_on(sessions, n_urls, [*keys, "start_ms"], null_safe=null_safe)
    cols = [*keys, F.col("start_ms").cast("bigint"), F.col("end_ms").cast("bigint"),
            F.col("len_ms").cast("bigint")]
    if url is not None:
        cols.append(F.col("n_urls").cast("bigint"))
    cols.append(F.col("n_requests").cast("bigint"))
    cols.extend(F.col(c) for c in extra)
    return sessions.select(*cols)


def mark_requests(requests: DataFrame, keys: str | Sequence[str] = "ip", ts: str = "ts_ms",
                  seq: str = "line_seq", url: str = "url", gap_ms: int = GAP_MS) -> DataFrame:
    """Every request with ``start_ms``, running ``len_ms`` and ``is_new``.

    ``is_new`` is 1 when no earlier request of the same session, in
    ``(ts_ms, seq)`` order, has the same URL. The first occurrence of each
    (session, URL) is found by aggregation (so a monitor hitting one URL all day
    is combined map-side) and matched back on ``seq``, which must be unique.
    """
    keys = _keys(keys)
    rk = _run_key(keys, None)
    runs = stitched_runs(requests, keys, ts, gap_ms, None).select(*rk, "start_ms")
    bucketed = _with_buckets(requests, ts, gap_ms, None)
    with_start = join_on(bucketed, runs, rk)
    first_per_run = bucketed.groupBy(*rk, url).agg(F.min(F.struct(ts, seq)).alias("_f"))
    first = (join_on(first_per_run, runs, rk)
             .groupBy(*keys, "start_ms", url).agg(F.min("_f").alias("_f"))
             .select(F.col("_f")[seq].alias(seq), F.lit(1).alias("is_new")))
    return (with_start.join(first, seq, "left")
            .select(*[c for c in requests.columns], F.col("start_ms").cast("bigint"),
                    (F.col(ts) - F.col("start_ms")).cast("bigint").alias("len_ms"),
                    F.coalesce(F.col("is_new"), F.lit(0)).cast("int").alias("is_new")))
