"""CSV folders and full records, with bad lines made up for the test."""

import logging

from sessionflow.plans import parsing
from sessionflow.sources import csv


def test_bad_lines_are_reported(spark, tmp_path, caplog):
    (tmp_path / "average").mkdir()
    (tmp_path / "engaged").mkdir()
    (tmp_path / "average/part-0").write_text("82268\n\n5000,3\nabc\n82268\n99999999999999999999\n")
    (tmp_path / "engaged/part-0").write_text("1,192.0.2.1,70\n2,192.0.2.1,70\n1,192.0.2.1,7.5\n1,192.0.2.1,70,1\n1,192.0.2.2,-1\n")
    with caplog.at_level(logging.WARNING):
        found = csv.read_report_csv(spark, str(tmp_path / "average"), str(tmp_path / "engaged")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("average", None, 82268)] * 2 + [("engaged", "192.0.2.1", 70), ("engaged", "192.0.2.2", -1)], key=str)
    assert "average: 4 lines rejected" in caplog.text and "engaged: 3 lines rejected" in caplog.text


def test_written_lines_are_read_again(spark, tmp_path):
    average = spark.createDataFrame([(0, 82268), (1, None)], "w_start_ms long, avg_len_ms long").where("avg_len_ms > 0")
    engaged = spark.createDataFrame([("192.0.2.1", 70)], "ip string, total_ms long")
    csv.write_average_lines(average, str(tmp_path / "average"))
    csv.write_engaged_lines(engaged, str(tmp_path / "engaged"))
    found = csv.read_report_csv(spark, str(tmp_path / "average"), str(tmp_path / "engaged")).collect()
    assert sorted(map(tuple, found)) == [("average", None, 82268), ("engaged", "192.0.2.1", 70)]


def test_a_dash_is_no_status(spark):
    line = ('2026-03-05T06:00:00.000001Z lb 192.0.2.1:4000 {} 0.1 0.2 0.3 {} {} 0 72 "GET http://a/ HTTP/1.1" "agent" - -')
    values = [line.format("-", "-", "-"), line.format("192.0.2.9:80", "200", "200") + "\r", line.format("-", "x", "-")]
    lines = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(values)], "line_seq long, log_file string, line_no int, value string")
    records, rejects = parsing.records_and_rejects(lines)
    assert [(r.line_seq, r.backend, r.lb_status, r.backend_status) for r in records.orderBy("line_seq").collect()] == [
        (0, None, None, None), (1, "192.0.2.9:80", 200, 200)]
    assert [r.line_seq for r in rejects.collect()] == [2]


def test_blanks_and_quotes_stay_in_their_fields(spark):
    """A made-up line with quotes in bare fields and blanks in quoted ones, and lines that are no records."""
    line = '2026-03-05T06:00:00.000001Z l"b 192.0.2.1:4000 "x 0.1 0.2 0.3 200 200 0 72 "GET  http://a/ $1" "x  y \t z" q" -'
    lines = spark.createDataFrame([(1, "f", 1, line), (2, "f", 2, None), (3, "f", 3, ""), (4, "f", 4, line + "\r\r")],
                                  "line_seq long, log_file string, line_no int, value string")
    records, rejects = parsing.records_and_rejects(lines)
    fields = ["lb_name", "client_ip", "client_port", "backend", "sent_bytes", "request", "user_agent", "ssl_cipher", "ssl_protocol"]
    assert [tuple(r) for r in records.select(*fields).collect()] == [
        ('l"b', "192.0.2.1", 4000, '"x', 72, "GET  http://a/ $1", "x  y \t z", 'q"', "-")] * 2
    assert sorted(r.line_seq for r in rejects.collect()) == [2, 3]
