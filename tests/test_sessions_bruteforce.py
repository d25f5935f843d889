"""Gap sessions and window pieces against a direct, row-by-row sessionizer on small made-up rows."""

import random

import pandas as pd
import pytest

from sessionflow.operators import sessions
from tests.frames import assert_same_rows

GAP = 10
WINDOW = 100


def brute_sessions(rows, gap):
    """Whole sessions per key: rows sorted by (ts, seq), a pause > gap opens a new one."""
    out = []
    by_key = {}
    for seq, k, ts, url in rows:
        by_key.setdefault(k, []).append((ts, seq, url))
    for k, reqs in by_key.items():
        reqs.sort()
        cur = None
        for ts, seq, url in reqs:
            if cur is None or ts - cur["last"] > gap:
                cur = {"k": k, "start": ts, "last": ts, "reqs": []}
                out.append(cur)
            cur["last"] = ts
            cur["reqs"].append((ts, seq, url))
    return out


def brute_pieces(rows, gap, window, min_len):
    out = []
    for s in brute_sessions(rows, gap):
        seen = set()
        pieces = {}
        for ts, _, url in s["reqs"]:
            w = ts - ts % window
            p = pieces.setdefault(w, {"last": ts, "new": 0})
            p["last"] = max(p["last"], ts)
            if url not in seen:
                seen.add(url)
                p["new"] += 1
        for w, p in pieces.items():
            length = p["last"] - s["start"]
            if min_len is None or length > min_len:
                out.append((w, s["k"], s["start"], length, p["new"]))
    return pd.DataFrame(out, columns=["w_start_ms", "ip", "start_ms", "len_ms", "n_urls"])


def random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        # one hot key carries about a third of the rows; ties in time are frequent
        k = "hot" if rng.random() < 0.35 else f"c{rng.randint(0, 9)}"
        rows.append((seq, k, rng.randint(0, 600), f"/p{rng.randint(0, 5)}"))
    # a pause of exactly the gap stays in the session, one more ms breaks it
    rows += [(n, "edge", 0, "/a"), (n + 1, "edge", GAP, "/a"), (n + 2, "edge", 2 * GAP + 1, "/b")]
    # a session crossing a window edge, with a repeated URL in the second piece
    rows += [(n + 3, "cross", 95, "/x"), (n + 4, "cross", 103, "/x"), (n + 5, "cross", 108, "/y")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, ip string, ts_ms long, url string")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pieces_match_bruteforce(spark, seed):
    rows = random_rows(seed)
    got = sessions.session_pieces(frame(spark, rows), "ip", gap_ms=GAP, window_ms=WINDOW, min_len_ms=1).toPandas()
    assert_same_rows(got, brute_pieces(rows, GAP, WINDOW, 1))


def test_pieces_without_cut(spark):
    rows = random_rows(7)
    got = sessions.session_pieces(frame(spark, rows), "ip", gap_ms=GAP, window_ms=WINDOW, min_len_ms=None).toPandas()
    assert_same_rows(got, brute_pieces(rows, GAP, WINDOW, None))


def test_whole_sessions_match_bruteforce(spark):
    rows = random_rows(11)
    got = sessions.gap_sessions(frame(spark, rows), "ip", gap_ms=GAP).toPandas()
    exp = pd.DataFrame(
        [(s["k"], s["start"], s["last"], s["last"] - s["start"], len({u for _, _, u in s["reqs"]}), len(s["reqs"]))
         for s in brute_sessions(rows, GAP)],
        columns=["ip", "start_ms", "end_ms", "len_ms", "n_urls", "n_requests"])
    assert_same_rows(got, exp)


def test_gap_edge_and_window_edge(spark):
    rows = random_rows(0, n=0)
    whole = sessions.gap_sessions(frame(spark, rows), "ip", gap_ms=GAP).orderBy("ip", "start_ms").collect()
    edge = [(r.start_ms, r.end_ms) for r in whole if r.ip == "edge"]
    assert edge == [(0, GAP), (2 * GAP + 1, 2 * GAP + 1)]
    pieces = sessions.session_pieces(frame(spark, rows), "ip", gap_ms=GAP, window_ms=WINDOW, min_len_ms=None)
    cross = sorted((r.w_start_ms, r.start_ms, r.len_ms, r.n_urls) for r in pieces.collect() if r.ip == "cross")
    assert cross == [(0, 95, 0, 1), (100, 95, 13, 1)]


def test_marked_requests(spark):
    rows = random_rows(5)
    got = sessions.mark_requests(frame(spark, rows), "ip", seq="seq", gap_ms=GAP).toPandas()
    exp = []
    for s in brute_sessions(rows, GAP):
        seen = set()
        for ts, seq, url in s["reqs"]:
            exp.append((seq, s["k"], ts, url, s["start"], ts - s["start"], 0 if url in seen else 1))
            seen.add(url)
    exp = pd.DataFrame(exp, columns=["seq", "ip", "ts_ms", "url", "start_ms", "len_ms", "is_new"])
    assert_same_rows(got, exp)
