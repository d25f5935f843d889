"""The table merged hour by hour against sessions of everything delivered so far. The requests are made up."""

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sessionflow.operators.sessions import GAP_MS, WINDOW_MS, session_pieces
from sessionflow.plans import session_table
from sessionflow.plans.session_table import SessionTable
from sessionflow.sources import tables

# The windows of 120 hours change two hours after the first delivery.
EDGE = datetime.fromtimestamp(4_110 * WINDOW_MS / 1000, timezone.utc)
FIRST_HOUR = int(EDGE.timestamp()) // 3600 - 2
SCHEMA = "record_id bigint, ts timestamp, client_ip string, url string, delivered_at timestamp"


def deliveries():
    """Requests of three clients; a third comes hours late, and some are delivered twice."""
    draw = random.Random(9)
    rows = []
    for client in ("192.0.2.1", "192.0.2.2", None):
        ts = EDGE - timedelta(hours=2)
        while ts < EDGE + timedelta(hours=5):
            delivered = ts + timedelta(hours=draw.choice([0, 0, 0, 1, 3]), seconds=5)
            rows.append((len(rows), ts, client, draw.choice("abcde"), delivered))
            if draw.random() < 0.1:
                rows.append((len(rows), *rows[-1][1:4], delivered + timedelta(hours=2)))
            ts += timedelta(milliseconds=draw.choice([400, 240_000, 600_000, GAP_MS, GAP_MS + 1, 3 * GAP_MS]))
    return rows + [(len(rows), None, "192.0.2.1", "a", EDGE)]


def test_changes_and_table_follow_every_hour(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session_table, "FOLD_EVERY", 3)
    records = spark.createDataFrame(deliveries(), SCHEMA).persist()
    table = SessionTable(spark, str(tmp_path))
    half = F.col("delivered_at") < F.lit(EDGE + timedelta(hours=1))
    table.merge_deliveries(records.where(half))
    # A run killed while it writes the next hour leaves files, but no mark of success.
    killed = tmp_path / f"merged/version={FIRST_HOUR + 3}"
    table.changes().withColumn("kind", F.lit("change")).write.parquet(str(killed))
    os.remove(killed / "_SUCCESS")
    table.merge_deliveries(records)
    hours = table.versions()
    assert hours[:4] == [FIRST_HOUR + i for i in range(4)] and len(table.versions("folded")) == len(hours) // 3

    feed, state = table.changes().collect(), {}
    kinds = set()
    for hour in hours:
        end = datetime.fromtimestamp((hour + 1) * 3600, timezone.utc)
        so_far = session_pieces(tables.table_requests(records.where(F.col("delivered_at") < F.lit(end)))).collect()
        after = {(r.ip, r.start_ms, r.w_start_ms): (r.len_ms, r.n_urls) for r in so_far}
        expected = {(key, "insert" if key not in state else "delete" if key not in after else "update",
                     after.get(key, (None, None)), state.get(key, (None, None)))
                    for key in state.keys() | after.keys() if state.get(key) != after.get(key)}
        own = [r for r in feed if r.hour.timestamp() == hour * 3600]
        assert {((r.ip, r.start_ms, r.w_start_ms), r.change, (r.len_ms, r.n_urls), (r.old_len_ms, r.old_n_urls))
                for r in own} == expected and len(own) == len(expected)
        kinds |= {r.change for r in own}
        state = after
    assert kinds == {"insert", "update", "delete"}
    assert {((r.ip, r.start_ms, r.w_start_ms), (r.len_ms, r.n_urls)) for r in table.sessions().collect()} == set(state.items())


def test_no_deliveries(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path / "new"))
    table.merge_deliveries(spark.createDataFrame([], SCHEMA))
    assert table.sessions().count() == 0 and table.changes().count() == 0


def test_waiting_hours_share_a_run(spark, tmp_path):
    records = spark.createDataFrame([r for r in deliveries() if r[4] < EDGE + timedelta(hours=1)], SCHEMA).persist()
    together, apart = SessionTable(spark, str(tmp_path / "together")), SessionTable(spark, str(tmp_path / "apart"))
    together.merge_deliveries(records)
    assert len(together.versions()) == 3 and len(os.listdir(tmp_path / "together/merged")) == 1
    for hours in range(3):
        apart.merge_deliveries(records.where(F.col("delivered_at") < F.lit(EDGE + timedelta(hours=hours - 1))))
    assert len(os.listdir(tmp_path / "apart/merged")) == 3
    columns = sorted(apart.changes().columns)
    feeds = [sorted(map(str, table.changes().select(columns).collect())) for table in (together, apart)]
    assert feeds[0] == feeds[1] and feeds[0]


def test_long_session_of_many_hours_is_not_copied_for_each(spark, tmp_path):
    rows = [(i, EDGE + timedelta(minutes=i), "192.0.2.1", str(i % 60), EDGE + timedelta(minutes=i)) for i in range(20 * 60)]
    table = SessionTable(spark, str(tmp_path))
    requests = tables.table_requests(spark.createDataFrame(rows, SCHEMA), ("delivered_at",)).withColumn("version", session_table.delivery_hour())
    assert table._placed(table._parts(FIRST_HOUR), requests).count() == len(rows)
