"""Estimates from stored summaries against exact counts, and lookups in the client store."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.logline import file_hour_ms
from sessionflow.plans import approx, common, summaries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    """Good log lines with their UTC day and file hour, in order of both hours and times."""
    rows = common.log_requests(spark, folder, "log_file").select(
        "ts_ms", "ip", "url", summaries.utc_day("ts_ms").alias("day"), file_hour_ms(F.col("log_file")).alias("hour"))
    return rows.orderBy("hour", "ts_ms").collect()


def test_new_urls(spark, folder, lines):
    found = {r.day: r for r in summaries.approx_new_urls_per_day(spark, folder).collect()}
    by_day, seen = defaultdict(list), set()
    for line in lines:
        by_day[line.day].append(line.url)
    assert found.keys() == by_day.keys()
    for day in sorted(by_day):
        own = set(by_day[day])
        new = own - seen
        seen |= own
        assert found[day].n_requests == len(by_day[day])
        assert abs(found[day].n_urls_est - len(own)) <= 0.05 * len(own)
        assert abs(found[day].n_new_est - len(new)) <= 0.05 * len(seen) and found[day].n_new_est >= 0


def test_watermark_lags(spark, folder, lines):
    found = summaries.watermark_lag_choice(spark, folder).collect()
    behind, earlier, top, hour = defaultdict(list), None, None, None
    for line in lines:
        if line.hour != hour:
            earlier, hour = top, line.hour
        behind[line.hour // summaries.DAY_MS].append(max(0, (earlier or 0) - line.ts_ms))
        top = max(top or 0, line.ts_ms)
    assert len(found) == 3 * len(behind)
    for r in found:
        day = (r.day - type(r.day)(1970, 1, 1)).days
        known = [b for d, own in behind.items() if d <= day for b in own]
        p, n = r.on_time_permille / 1000, len(known)
        assert r.n_lines == n and r.lag_ms in known
        assert sum(b < r.lag_ms for b in known) <= (p + 0.0005) * n
        assert sum(b <= r.lag_ms for b in known) >= (p - 0.0005) * n


def test_heavy_hitters(spark, folder, lines):
    found = {(r.day, r.url): r for r in approx.approx_heavy_hitter_urls(spark, folder).collect()}
    counts, days = Counter((r.day, r.url) for r in lines), Counter(r.day for r in lines)
    assert {key for key, n in counts.items() if n >= 0.01 * days[key[0]]} <= found.keys()
    for key, r in found.items():
        assert r.n_day == days[key[0]] and counts[key] >= 0.005 * r.n_day
        assert abs(r.n_est - counts[key]) <= 0.001 * r.n_day
