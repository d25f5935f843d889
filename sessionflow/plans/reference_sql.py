"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark plans.

Each constant is a complete query over the tables registered as views under
their own names (``lb_log_lines``, ``lb_requests``, ``sweep_params``, ``events``).
They are written for clarity, not scale: plain windows over whole keys, which is
exactly what the Spark plans avoid. Millisecond times are ``epoch_us // 1000``
(truncating, as the parser does); sums are cast back to BIGINT.
"""

from __future__ import annotations

from sessionflow.functions.logline import LOG_LINE_PATTERN

# ------------------------------------------------------------------ fragments

# Exact shape of a millisecond time; DuckDB's strptime alone would accept leading
# blanks and short fractions.
_TIME_SHAPE_US = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"

_PARSED = f"""parsed AS (
  SELECT line_seq, log_file, line_no, value, ok,
         CAST(CASE WHEN ok THEN epoch_ms(t) ELSE 0 END AS BIGINT) AS ts_ms,
         CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_PATTERN}', 2) ELSE 'unknown' END AS ip,
         CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_PATTERN}', 3) ELSE 'unknown' END AS url
  FROM (SELECT *, coalesce(m AND t IS NOT NULL, false) AS ok FROM (
    SELECT *, regexp_matches(line, '{LOG_LINE_PATTERN}') AS m,
           CASE WHEN regexp_matches(regexp_extract(line, '{LOG_LINE_PATTERN}', 1), '{_TIME_SHAPE}')
                THEN try_strptime(regexp_extract(line, '{LOG_LINE_PATTERN}', 1), '%Y-%m-%dT%H:%M:%S.%g') END AS t
    FROM (SELECT *, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
          FROM lb_log_lines))))"""

_LOG_REQ = "req AS (SELECT line_seq AS seq, ts_ms, ip AS k, url FROM parsed WHERE ok)"

_TABLE_REQ = ("req AS (SELECT record_id AS seq, epoch_us(ts) // 1000 AS ts_ms, client_ip AS k, url "
              "FROM lb_requests WHERE ts IS NOT NULL AND client_ip IS NOT NULL)")

_EVENT_REQ = ("req AS (SELECT event_id AS seq, epoch_us(ts) // 1000 AS ts_ms, user_id AS k, event_type AS url "
              "FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)")


def _marked(gap: int = 900000, order: str = "ts_ms, seq") -> str:
    """CTEs ``a, b, m`` over ``req(seq, ts_ms, k, url)``: session id, start and new-URL flag."""
    return f"""a AS (SELECT *, lag(ts_ms) OVER (PARTITION BY k ORDER BY {order}) AS prev FROM req),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > {gap} THEN 1 ELSE 0 END)
        OVER (PARTITION BY k ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM a),
m AS (SELECT *, first_value(ts_ms) OVER (PARTITION BY k, sid ORDER BY {order}
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ms,
        CASE WHEN row_number() OVER (PARTITION BY k, sid, url ORDER BY {order}) = 1 THEN 1 ELSE 0 END AS is_new
      FROM b)"""


def _pieces(gap: int = 900000, window: int = 432000000, min_len: int = 1000, order: str = "ts_ms, seq") -> str:
    """CTE ``pieces(w_start_ms, k, start_ms, len_ms, n_urls)``: kept pieces split at windows."""
    return f"""{_marked(gap, order)},
pieces AS (SELECT CAST(ts_ms - ts_ms % {window} AS BIGINT) AS w_start_ms, k, CAST(start_ms AS BIGINT) AS start_ms,
             CAST(max(ts_ms - start_ms) AS BIGINT) AS len_ms, CAST(sum(is_new) AS BIGINT) AS n_urls
           FROM m GROUP BY ALL HAVING max(ts_ms - start_ms) > {min_len})"""


_WHOLE = """whole AS (SELECT k, CAST(min(ts_ms) AS BIGINT) AS start_ms, CAST(max(ts_ms) AS BIGINT) AS end_ms,
             CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS len_ms, CAST(count(DISTINCT url) AS BIGINT) AS n_urls,
             CAST(count(*) AS BIGINT) AS n_requests
           FROM m GROUP BY k, sid)"""

_LOG_PIECES = f"WITH {_PARSED},\n{_LOG_REQ},\n{_pieces()}"
_LOG_WHOLE = f"WITH {_PARSED},\n{_LOG_REQ},\n{_marked()},\n{_WHOLE}"

_TOPK = """SELECT w_start_ms, k AS ip, total_ms, CAST(rank AS INTEGER) AS rank FROM (
  SELECT w_start_ms, k, CAST(sum(len_ms) AS BIGINT) AS total_ms,
         row_number() OVER (PARTITION BY w_start_ms ORDER BY sum(len_ms) DESC, k) AS rank
  FROM pieces GROUP BY w_start_ms, k) WHERE rank <= 10"""

_US_HOUR = "to_timestamp((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000)"
_US_DAY = "CAST(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS DATE)"
_MS_DAY = "CAST(DATE '1970-01-01' + CAST({c} // 86400000 AS INTEGER) AS DATE)"

_UNIQUE_RECORDS = """uniq AS (
  SELECT min(record_id) AS record_id, ts, lb_name, client_ip, client_port, backend_ip, backend_port,
         request_time, backend_time, response_time, lb_status, backend_status, received_bytes, sent_bytes,
         method, url, protocol, user_agent, ssl_cipher, ssl_protocol, arg_min(delivered_at, record_id) AS delivered_at,
         CAST(count(*) AS BIGINT) AS n_copies
  FROM lb_requests
  GROUP BY ts, lb_name, client_ip, client_port, backend_ip, backend_port, request_time, backend_time,
           response_time, lb_status, backend_status, received_bytes, sent_bytes, method, url, protocol,
           user_agent, ssl_cipher, ssl_protocol)"""

_TIMED = """timed AS (
  SELECT line_seq, split_part(substr(value, 43), ':', 1) AS ip, epoch_us(t) AS ts_us,
         (epoch_us(t) - epoch_us(TIMESTAMP '2026-03-05 06:00:00')) / 1000000.0 AS ts_s
  FROM (SELECT *, CASE WHEN regexp_matches(substr(value, 1, 27), '{shape}')
                   THEN try_strptime(substr(value, 1, 27), '%Y-%m-%dT%H:%M:%S.%fZ') END AS t FROM {src})
  WHERE t IS NOT NULL)"""

_DISORDER = """dis AS (
  SELECT ip, arg_min(ts_s, line_seq) AS first_ts_s,
         CAST(sum(CASE WHEN ts_us < prev THEN 1 ELSE 0 END) AS BIGINT) AS count_disorder,
         CAST(count(*) AS BIGINT) AS count
  FROM (SELECT *, lag(ts_us) OVER (PARTITION BY ip ORDER BY line_seq) AS prev FROM timed) GROUP BY ip)"""

# ------------------------------------------------------------------ log text

PARSED_LINES_SQL = f"WITH {_PARSED} SELECT line_seq, ts_ms, ip, url, ok FROM parsed"

MALFORMED_LINE_COUNT_SQL = f"""WITH {_PARSED}
SELECT CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_good,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_malformed FROM parsed"""

QUARANTINED_LINES_SQL = f"WITH {_PARSED} SELECT line_seq, log_file, line_no, value FROM parsed WHERE NOT ok"

FILE_LINE_INVENTORY_SQL = f"""WITH {_PARSED}
SELECT log_file, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_malformed,
       min(ts_ms) FILTER (WHERE ok) AS min_ts_ms, max(ts_ms) FILTER (WHERE ok) AS max_ts_ms,
       min(line_seq) AS first_line_seq, max(line_no) AS max_line_no
FROM parsed GROUP BY log_file"""

LATE_LINE_PROFILE_SQL = f"""WITH {_PARSED}
SELECT CAST((epoch_ms(strptime(regexp_extract(log_file, '_([0-9]{{8}}T[0-9]{{2}})00Z', 1), '%Y%m%dT%H'))
             - (ts_ms - ts_ms % 3600000)) // 3600000 AS BIGINT) AS late_h,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT ip) AS BIGINT) AS n_ips
FROM parsed WHERE ok GROUP BY ALL"""

FIRST_DELIVERY_LINES_SQL = """SELECT min(line_seq) AS line_seq, arg_min(log_file, line_seq) AS log_file,
       arg_min(line_no, line_seq) AS line_no, value FROM lb_log_lines GROUP BY value"""

LINE_OFFSET_SECONDS_SQL = f"WITH {_TIMED.format(shape=_TIME_SHAPE_US, src='lb_log_lines')} SELECT line_seq, ts_s FROM timed"

FIXED_WIDTH_IP_SQL = """SELECT line_seq, split_part(substr(value, 43), ':', 1) AS ip
FROM lb_log_lines WHERE length(value) >= 43"""

PREFIX_SAMPLE_SQL = "SELECT * FROM lb_log_lines ORDER BY line_seq LIMIT 20001"

# ------------------------------------------------------------------ disorder

DISORDER_BY_IP_SQL = f"""WITH {_TIMED.format(shape=_TIME_SHAPE_US, src='lb_log_lines')}, {_DISORDER}
SELECT ip, first_ts_s, count_disorder, count FROM dis"""

DISORDERED_IPS_RANKED_SQL = f"""WITH {_TIMED.format(shape=_TIME_SHAPE_US, src='lb_log_lines')}, {_DISORDER}
SELECT ip, count_disorder, count,
       CAST(row_number() OVER (ORDER BY count_disorder, ip) AS INTEGER) AS rank_disorder,
       CAST(row_number() OVER (ORDER BY count, ip) AS INTEGER) AS rank_count
FROM dis WHERE count_disorder > 0"""

IP_TIME_SERIES_SQL = f"""WITH {_TIMED.format(shape=_TIME_SHAPE_US, src='lb_log_lines')}
SELECT line_seq, row_number() OVER (ORDER BY line_seq) AS pos, ts_s FROM timed WHERE ip = '198.18.7.21'"""

DISORDER_PROFILE_SQL = f"""WITH head AS (SELECT * FROM lb_log_lines ORDER BY line_seq LIMIT 20001),
{_TIMED.format(shape=_TIME_SHAPE_US, src='head')}, {_DISORDER}
SELECT ip, first_ts_s AS ts_s, count_disorder, count FROM dis WHERE count_disorder > 0"""

MAX_LATENESS_SQL = f"""WITH {_PARSED},
r AS (SELECT ip, ts_ms, max(ts_ms) OVER (PARTITION BY ip ORDER BY line_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM parsed WHERE ok)
SELECT ip, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(*) FILTER (WHERE mx > ts_ms) AS BIGINT) AS n_behind,
       CAST(coalesce(max(CASE WHEN mx > ts_ms THEN mx - ts_ms END), 0) AS BIGINT) AS max_behind_ms
FROM r GROUP BY ip"""

WATERMARK_LAG_COVERAGE_SQL = f"""WITH {_PARSED},
r AS (SELECT ts_ms, max(ts_ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM parsed WHERE ok),
lags AS (SELECT DISTINCT lag_ms FROM sweep_params)
SELECT CAST(lag_ms AS BIGINT) AS lag_ms, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE ts_ms < mx - lag_ms) AS BIGINT) AS n_behind,
       CAST(coalesce(max(CASE WHEN ts_ms < mx - lag_ms THEN mx - lag_ms - ts_ms END), 0) AS BIGINT) AS max_behind_ms
FROM r CROSS JOIN lags GROUP BY lag_ms"""

DELIVERY_DISORDER_SQL = """WITH r AS (
  SELECT client_ip, epoch_us(ts) AS us,
         lag(epoch_us(ts)) OVER (PARTITION BY client_ip ORDER BY record_id) AS prev,
         max(epoch_us(ts)) OVER (PARTITION BY client_ip ORDER BY record_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM lb_requests WHERE ts IS NOT NULL AND client_ip IS NOT NULL)
SELECT client_ip, CAST(count(*) FILTER (WHERE us < prev) AS BIGINT) AS count_disorder, CAST(count(*) AS BIGINT) AS count,
       coalesce(max(CASE WHEN mx > us THEN mx - us END), 0) / 1000000.0 AS max_back_s
FROM r GROUP BY client_ip"""

# ------------------------------------------------------------------ sessions of the log

SESSIONIZED_REQUESTS_SQL = f"""WITH {_PARSED},
{_LOG_REQ},
{_marked()}
SELECT seq AS line_seq, k AS ip, ts_ms, CAST(start_ms AS BIGINT) AS start_ms,
       CAST(ts_ms - start_ms AS BIGINT) AS len_ms, CAST(is_new AS INTEGER) AS is_new FROM m"""

GAP_SESSIONS_UNSPLIT_SQL = f"""{_LOG_WHOLE}
SELECT k AS ip, start_ms, end_ms, len_ms, n_urls, n_requests FROM whole WHERE len_ms > 1000"""

LOG_SESSION_PIECES_SQL = f"""{_LOG_PIECES}
SELECT w_start_ms, k AS ip, start_ms, len_ms, n_urls FROM pieces"""

ARRIVAL_PIECES_SQL = f"""WITH {_PARSED},
{_LOG_REQ},
{_marked(order="seq")},
pieces AS (SELECT CAST(ts_ms - ts_ms % 432000000 AS BIGINT) AS w_start_ms, k, CAST(start_ms AS BIGINT) AS start_ms,
             CAST(max(ts_ms - start_ms) AS BIGINT) AS len_ms, CAST(sum(is_new) AS BIGINT) AS n_urls
           FROM m GROUP BY 1, k, start_ms HAVING max(ts_ms - start_ms) > 1000)
SELECT w_start_ms, k AS ip, start_ms, len_ms, n_urls FROM pieces"""

HOT_CLIENT_PIECES_SQL = f"""{_LOG_PIECES}
SELECT w_start_ms, k AS ip, start_ms, len_ms, n_urls FROM pieces WHERE k = '198.18.7.21'"""

ENGAGED_TOTALS_SQL = f"""{_LOG_PIECES}
SELECT w_start_ms, k AS ip, CAST(sum(len_ms) AS BIGINT) AS total_ms, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(max(len_ms) AS BIGINT) AS max_len_ms FROM pieces GROUP BY w_start_ms, k"""

ENGAGED_BY_AVERAGE_SQL = f"""{_LOG_PIECES}
SELECT w_start_ms, k AS ip, avg_len_ms, n_sessions, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY w_start_ms ORDER BY avg_len_ms DESC, k) AS rank FROM (
    SELECT w_start_ms, k, CAST(sum(len_ms) // count(*) AS BIGINT) AS avg_len_ms, CAST(count(*) AS BIGINT) AS n_sessions
    FROM pieces GROUP BY w_start_ms, k)) WHERE rank <= 10"""

ENGAGED_TOP10_OVERALL_SQL = f"""{_LOG_WHOLE}
SELECT CAST(rank AS INTEGER) AS rank, k AS ip, total_ms, n_sessions FROM (
  SELECT k, CAST(sum(len_ms) AS BIGINT) AS total_ms, CAST(count(*) AS BIGINT) AS n_sessions,
         row_number() OVER (ORDER BY sum(len_ms) DESC, k) AS rank
  FROM whole WHERE len_ms > 1000 GROUP BY k) WHERE rank <= 10"""

AVERAGE_SESSION_OVERALL_SQL = f"""{_LOG_WHOLE}
SELECT CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(CASE WHEN count(*) > 0 THEN sum(len_ms) // count(*) END AS BIGINT) AS avg_len_ms,
       CAST(count(DISTINCT k) AS BIGINT) AS n_ips
FROM whole WHERE len_ms > 1000"""

RETURNING_CLIENTS_SQL = f"""{_LOG_WHOLE}
SELECT k AS ip, CAST(count(*) AS BIGINT) AS n_sessions, CAST(count(DISTINCT start_ms // 86400000) AS BIGINT) AS n_days,
       min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms,
       CAST(count(*) FILTER (WHERE len_ms > 1000) AS BIGINT) AS n_kept
FROM whole GROUP BY k"""

SESSIONS_PER_DAY_SQL = f"""{_LOG_WHOLE}
SELECT {_MS_DAY.format(c='start_ms')} AS day, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(count(DISTINCT k) AS BIGINT) AS n_ips, CAST(count(*) FILTER (WHERE len_ms > 1000) AS BIGINT) AS n_kept,
       CAST(coalesce(sum(len_ms) FILTER (WHERE len_ms > 1000), 0) AS BIGINT) AS sum_len_ms,
       CAST(CASE WHEN count(*) FILTER (WHERE len_ms > 1000) > 0
            THEN sum(len_ms) FILTER (WHERE len_ms > 1000) // count(*) FILTER (WHERE len_ms > 1000) END AS BIGINT)
         AS avg_len_ms
FROM whole GROUP BY 1"""

SESSION_DEPTH_HISTOGRAM_SQL = f"""{_LOG_WHOLE}
SELECT n_requests, CAST(count(*) AS BIGINT) AS n_sessions, CAST(count(DISTINCT k) AS BIGINT) AS n_ips
FROM whole GROUP BY n_requests"""

SESSION_ENTRY_EXIT_SQL = f"""WITH {_PARSED},
{_LOG_REQ},
{_marked()}
SELECT k AS ip, CAST(min(ts_ms) AS BIGINT) AS start_ms, arg_min(url, (ts_ms, seq)) AS entry_url,
       arg_max(url, (ts_ms, seq)) AS exit_url, CAST(count(*) AS BIGINT) AS n_requests
FROM m GROUP BY k, sid"""

CONCURRENT_SESSIONS_SQL = f"""{_LOG_WHOLE}
SELECT CAST(m * 60000 AS BIGINT) AS m_start_ms, CAST(count(*) AS BIGINT) AS n_active,
       CAST(count(DISTINCT k) AS BIGINT) AS n_ips
FROM (SELECT k, unnest(range(start_ms // 60000, end_ms // 60000 + 1)) AS m FROM whole) GROUP BY m"""

GAP_HISTOGRAM_SQL = f"""WITH {_PARSED},
g AS (SELECT ip, ts_ms - lag(ts_ms) OVER (PARTITION BY ip ORDER BY ts_ms, line_seq) AS gap FROM parsed WHERE ok)
SELECT CAST(gap // 60000 AS BIGINT) AS gap_min, CAST(count(*) AS BIGINT) AS n_gaps,
       CAST(count(DISTINCT ip) AS BIGINT) AS n_ips
FROM g WHERE gap IS NOT NULL GROUP BY 1"""

PAGE_FLOW_SQL = f"""WITH {_PARSED},
once AS (SELECT ip, ts_ms, url, min(line_seq) AS seq FROM parsed WHERE ok GROUP BY value, ip, ts_ms, url),
steps AS (SELECT ip, url AS to_url, lag(url) OVER w AS from_url, ts_ms - lag(ts_ms) OVER w AS gap
          FROM once WINDOW w AS (PARTITION BY ip ORDER BY ts_ms, seq, url))
SELECT from_url, to_url, CAST(count(*) AS BIGINT) AS n_moves, CAST(count(DISTINCT ip) AS BIGINT) AS n_ips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM steps WHERE gap <= 900000 GROUP BY from_url, to_url"""

LOG_AVERAGE_SQL = f"""{_LOG_PIECES}
SELECT w_start_ms, CAST(sum(len_ms) // count(*) AS BIGINT) AS avg_len_ms FROM pieces GROUP BY w_start_ms"""

LOG_ENGAGED_SQL = f"{_LOG_PIECES}\n{_TOPK}"

WEBLOG_REPORT_SQL = f"""{_LOG_PIECES},
eng AS ({_TOPK})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM parsed) AS n_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM parsed WHERE NOT ok) AS n_malformed,
       (SELECT CAST(count(*) AS BIGINT) FROM pieces) AS n_sessions,
       (SELECT CAST(count(DISTINCT w_start_ms) AS BIGINT) FROM pieces) AS n_windows,
       (SELECT CAST(count(*) AS BIGINT) FROM eng) AS n_engaged"""

# ------------------------------------------------------------------ balancer records

REQUEST_TABLE_PIECES_SQL = f"""WITH {_TABLE_REQ},
{_pieces()}
SELECT w_start_ms, k AS ip, start_ms, len_ms, n_urls FROM pieces"""

AGENT_PIECES_SQL = f"""WITH req AS (
  SELECT record_id AS seq, epoch_us(ts) // 1000 AS ts_ms, struct_pack(ip := client_ip, ua := user_agent) AS k, url
  FROM lb_requests WHERE ts IS NOT NULL AND client_ip IS NOT NULL),
{_pieces()}
SELECT w_start_ms, k.ip AS ip, k.ua AS user_agent, start_ms, len_ms, n_urls FROM pieces"""

SESSION_ERROR_COUNTS_SQL = f"""WITH {_UNIQUE_RECORDS},
req AS (SELECT record_id AS seq, epoch_us(ts) // 1000 AS ts_ms, client_ip AS k, url, lb_status, backend_ip
        FROM uniq WHERE ts IS NOT NULL AND client_ip IS NOT NULL),
{_marked()}
SELECT k AS ip, CAST(min(ts_ms) AS BIGINT) AS start_ms, CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS len_ms,
       CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE lb_status BETWEEN 500 AND 599) AS BIGINT) AS n_5xx,
       CAST(count(*) FILTER (WHERE backend_ip IS NULL) AS BIGINT) AS n_no_backend
FROM m GROUP BY k, sid HAVING max(ts_ms) - min(ts_ms) > 1000"""

_SWEEP = f"""WITH {_TABLE_REQ},
p AS (SELECT * FROM sweep_params),
a AS (SELECT p.param_id, p.gap_ms, p.window_ms, p.min_len_ms, p.top_k, req.*,
             lag(ts_ms) OVER (PARTITION BY p.param_id, k ORDER BY ts_ms, seq) AS prev
      FROM req CROSS JOIN p),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > gap_ms THEN 1 ELSE 0 END)
        OVER (PARTITION BY param_id, k ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM a),
m AS (SELECT *, min(ts_ms) OVER (PARTITION BY param_id, k, sid) AS start_ms FROM b),
pieces AS (SELECT param_id, min_len_ms, top_k, ts_ms - ts_ms % window_ms AS w_start_ms, k, start_ms,
                  max(ts_ms - start_ms) AS len_ms
           FROM m GROUP BY param_id, min_len_ms, top_k, ts_ms - ts_ms % window_ms, k, start_ms)"""

PARAMETER_SWEEP_SUMMARY_SQL = f"""{_SWEEP}
SELECT CAST(param_id AS INTEGER) AS param_id, CAST(count(*) AS BIGINT) AS n_pieces,
       CAST(count(*) FILTER (WHERE len_ms > min_len_ms) AS BIGINT) AS n_kept,
       CAST(coalesce(sum(len_ms) FILTER (WHERE len_ms > min_len_ms), 0) AS BIGINT) AS sum_len_ms,
       CAST(CASE WHEN count(*) FILTER (WHERE len_ms > min_len_ms) > 0 THEN
            sum(len_ms) FILTER (WHERE len_ms > min_len_ms) // count(*) FILTER (WHERE len_ms > min_len_ms) END AS BIGINT)
         AS avg_len_ms
FROM pieces GROUP BY param_id"""

PARAMETER_SWEEP_TOPK_SQL = f"""{_SWEEP}
SELECT CAST(param_id AS INTEGER) AS param_id, CAST(w_start_ms AS BIGINT) AS w_start_ms, k AS ip, total_ms,
       CAST(rank AS INTEGER) AS rank FROM (
  SELECT param_id, top_k, w_start_ms, k, CAST(sum(len_ms) AS BIGINT) AS total_ms,
         row_number() OVER (PARTITION BY param_id, w_start_ms ORDER BY sum(len_ms) DESC, k) AS rank
  FROM pieces WHERE len_ms > min_len_ms GROUP BY param_id, top_k, w_start_ms, k) WHERE rank <= top_k"""

UNIQUE_RECORDS_SQL = f"""WITH {_UNIQUE_RECORDS}
SELECT record_id, ts, lb_name, client_ip, client_port, backend_ip, backend_port, request_time, backend_time,
       response_time, lb_status, backend_status, received_bytes, sent_bytes, method, url, protocol, user_agent,
       ssl_cipher, ssl_protocol, delivered_at, n_copies FROM uniq"""

STATUS_COUNTS_SQL = f"""WITH {_UNIQUE_RECORDS}
SELECT {_US_HOUR} AS hour, lb_status, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE backend_ip IS NULL) AS BIGINT) AS n_no_backend,
       CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes
FROM uniq WHERE ts IS NOT NULL GROUP BY ALL"""

BACKEND_ERRORS_SQL = f"""WITH {_UNIQUE_RECORDS}
SELECT {_US_HOUR} AS hour, backend_ip, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE backend_status BETWEEN 500 AND 599) AS BIGINT) AS n_backend_5xx,
       CAST(count(*) FILTER (WHERE lb_status BETWEEN 500 AND 599) AS BIGINT) AS n_lb_5xx,
       avg(backend_time) FILTER (WHERE backend_time >= 0) AS avg_backend_time
FROM uniq WHERE ts IS NOT NULL GROUP BY ALL"""

BYTES_PER_CLIENT_DAY_SQL = f"""WITH {_UNIQUE_RECORDS}
SELECT {_US_DAY} AS day, client_ip, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(sum(received_bytes) AS BIGINT) AS received_bytes, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes,
       CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM uniq WHERE ts IS NOT NULL AND client_ip IS NOT NULL GROUP BY ALL"""

SLOWEST_REQUESTS_SQL = f"""WITH {_UNIQUE_RECORDS}
SELECT day, CAST(rank AS INTEGER) AS rank, record_id, client_ip, url, total_s FROM (
  SELECT {_US_DAY} AS day, record_id, client_ip, url, request_time + backend_time + response_time AS total_s,
         row_number() OVER (PARTITION BY {_US_DAY}
                            ORDER BY request_time + backend_time + response_time DESC, record_id) AS rank
  FROM uniq WHERE ts IS NOT NULL AND backend_ip IS NOT NULL) WHERE rank <= 10"""

BACKEND_LATENCY_SQL = f"""WITH {_UNIQUE_RECORDS},
r AS (SELECT backend_ip, backend_time, row_number() OVER (PARTITION BY backend_ip ORDER BY backend_time, record_id) AS pos,
             count(*) OVER (PARTITION BY backend_ip) AS n
      FROM uniq WHERE ts IS NOT NULL AND backend_ip IS NOT NULL AND backend_time >= 0)
SELECT backend_ip, CAST(max(n) AS BIGINT) AS n_requests,
       max(CASE WHEN pos = ceil(0.5 * n) THEN backend_time END) AS p50,
       max(CASE WHEN pos = ceil(0.9 * n) THEN backend_time END) AS p90,
       max(CASE WHEN pos = ceil(0.99 * n) THEN backend_time END) AS p99
FROM r GROUP BY backend_ip"""

# ------------------------------------------------------------------ load of the shop

REQUESTS_PER_WINDOW_SQL = f"""WITH {_PARSED}
SELECT CAST(ts_ms - ts_ms % 432000000 AS BIGINT) AS w_start_ms, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT ip) AS BIGINT) AS n_ips, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM parsed WHERE ok GROUP BY 1"""

REQUESTS_PER_MINUTE_SQL = f"""WITH {_PARSED}
SELECT CAST(ts_ms - ts_ms % 60000 AS BIGINT) AS m_start_ms, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT ip) AS BIGINT) AS n_ips, CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM parsed WHERE ok GROUP BY 1"""

TOP_URLS_SQL = f"""WITH {_PARSED}
SELECT w_start_ms, url, n_requests, n_ips, CAST(rank AS INTEGER) AS rank FROM (
  SELECT CAST(ts_ms - ts_ms % 432000000 AS BIGINT) AS w_start_ms, url, CAST(count(*) AS BIGINT) AS n_requests,
         CAST(count(DISTINCT ip) AS BIGINT) AS n_ips,
         row_number() OVER (PARTITION BY ts_ms - ts_ms % 432000000 ORDER BY count(*) DESC, url) AS rank
  FROM parsed WHERE ok GROUP BY ts_ms - ts_ms % 432000000, url) WHERE rank <= 10"""

BUSIEST_CLIENTS_SQL = f"""WITH {_PARSED},
per AS (SELECT CAST(ts_ms - ts_ms % 3600000 AS BIGINT) AS hour_ms, ip, CAST(count(*) AS BIGINT) AS n_requests
        FROM parsed WHERE ok GROUP BY 1, ip)
SELECT hour_ms, CAST(rank AS INTEGER) AS rank, ip, n_requests, share FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_ms ORDER BY n_requests DESC, ip) AS rank,
         n_requests / sum(n_requests) OVER (PARTITION BY hour_ms) AS share FROM per) WHERE rank <= 5"""

# ------------------------------------------------------------------ shared event table

_EVENT_PIECES_15 = f"WITH {_EVENT_REQ},\n{_pieces()}"

EVENT_SESSIONS_6H_SQL = f"""WITH {_EVENT_REQ},
{_pieces(gap=21600000)}
SELECT w_start_ms, k AS user_id, start_ms, len_ms, n_urls FROM pieces"""

EVENT_AVERAGE_SQL = f"""{_EVENT_PIECES_15}
SELECT w_start_ms, CAST(count(*) AS BIGINT) AS n_sessions, CAST(sum(len_ms) // count(*) AS BIGINT) AS avg_len_ms
FROM pieces GROUP BY w_start_ms"""

EVENT_ENGAGED_SQL = f"""{_EVENT_PIECES_15}
SELECT w_start_ms, k AS user_id, total_ms, CAST(rank AS INTEGER) AS rank FROM (
  SELECT w_start_ms, k, CAST(sum(len_ms) AS BIGINT) AS total_ms,
         row_number() OVER (PARTITION BY w_start_ms ORDER BY sum(len_ms) DESC, k) AS rank
  FROM pieces GROUP BY w_start_ms, k) WHERE rank <= 10"""

# Shared fragments for SQL of jobs that stage their own input.
PARSED_CTE = _PARSED
TIME_SHAPE = _TIME_SHAPE
marked_cte = _marked
pieces_cte = _pieces
WHOLE_CTE = _WHOLE
TOPK_SELECT = _TOPK

# Query name -> reference SQL.

SITE_SESSIONS_SQL = f"""WITH {_PARSED},
req AS (SELECT line_seq AS seq, ts_ms, ip AS k, url, 1 AS source FROM parsed WHERE ok
        UNION ALL SELECT record_id, epoch_us(ts) // 1000, client_ip, url, 2 FROM lb_requests
        WHERE ts IS NOT NULL AND client_ip IS NOT NULL),
{_marked(order="ts_ms, source, seq")}
SELECT CAST(ts_ms - ts_ms % 432000000 AS BIGINT) AS w_start_ms, k AS ip, CAST(start_ms AS BIGINT) AS start_ms,
       CAST(max(ts_ms - start_ms) AS BIGINT) AS len_ms, CAST(sum(is_new) AS BIGINT) AS n_urls,
       CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM m GROUP BY ALL HAVING max(ts_ms - start_ms) > 1000"""


ROLLING_ENGAGED_SQL = f"""WITH {_PARSED},
days AS (SELECT DISTINCT ts_ms // 86400000 AS d FROM parsed WHERE ok),
req AS (SELECT d, n, ip, ts_ms FROM days, (VALUES (1), (3), (7)) AS ranges(n), parsed
        WHERE ok AND ts_ms // 86400000 BETWEEN d - n + 1 AND d),
opened AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY d, n, ip ORDER BY ts_ms) <= 900000 THEN 0 ELSE 1 END AS o
           FROM req),
numbered AS (SELECT *, sum(o) OVER (PARTITION BY d, n, ip ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS s FROM opened),
lens AS (SELECT d, n, ip, max(ts_ms) - min(ts_ms) AS len FROM numbered GROUP BY d, n, ip, s HAVING max(ts_ms) - min(ts_ms) > 1000),
ranked AS (SELECT d, n, ip, sum(len) AS total_ms, count(*) AS n_sessions,
                  row_number() OVER (PARTITION BY d, n ORDER BY sum(len) DESC, ip) AS r FROM lens GROUP BY d, n, ip)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, n AS n_days, r AS rank, ip, CAST(total_ms AS BIGINT) AS total_ms, n_sessions
FROM ranked WHERE r <= 10"""


BY_QUERY = {
    "malformed_line_count": MALFORMED_LINE_COUNT_SQL,
    "late_line_profile": LATE_LINE_PROFILE_SQL,
    "dedup_redelivered_lines": FIRST_DELIVERY_LINES_SQL,
    "line_offset_seconds": LINE_OFFSET_SECONDS_SQL,
    "fixed_width_ip_slice": FIXED_WIDTH_IP_SQL,
    "disorder_prefix_sample": PREFIX_SAMPLE_SQL,
    "disorder_by_ip": DISORDER_BY_IP_SQL,
    "disordered_ips_ranked": DISORDERED_IPS_RANKED_SQL,
    "ip_time_series": IP_TIME_SERIES_SQL,
    "disorder_profile_job": DISORDER_PROFILE_SQL,
    "max_lateness_per_ip": MAX_LATENESS_SQL,
    "watermark_lag_coverage": WATERMARK_LAG_COVERAGE_SQL,
    "delivery_disorder_by_client": DELIVERY_DISORDER_SQL,
    "sessionize_requests": SESSIONIZED_REQUESTS_SQL,
    "gap_sessions_unsplit": GAP_SESSIONS_UNSPLIT_SQL,
    "sessions_arrival_order": ARRIVAL_PIECES_SQL,
    "hot_client_sessions": HOT_CLIENT_PIECES_SQL,
    "engaged_totals": ENGAGED_TOTALS_SQL,
    "engaged_by_average": ENGAGED_BY_AVERAGE_SQL,
    "engaged_top10_overall": ENGAGED_TOP10_OVERALL_SQL,
    "average_session_overall": AVERAGE_SESSION_OVERALL_SQL,
    "rolling_engaged_clients": ROLLING_ENGAGED_SQL,
    "returning_clients": RETURNING_CLIENTS_SQL,
    "sessions_per_day": SESSIONS_PER_DAY_SQL,
    "session_depth_histogram": SESSION_DEPTH_HISTOGRAM_SQL,
    "session_entry_exit_pages": SESSION_ENTRY_EXIT_SQL,
    "concurrent_sessions_per_minute": CONCURRENT_SESSIONS_SQL,
    "inter_request_gap_histogram": GAP_HISTOGRAM_SQL,
    "page_flow": PAGE_FLOW_SQL,
    "sessions_by_ip_and_agent": AGENT_PIECES_SQL,
    "session_error_counts": SESSION_ERROR_COUNTS_SQL,
    "parameter_sweep_summary": PARAMETER_SWEEP_SUMMARY_SQL,
    "parameter_sweep_topk": PARAMETER_SWEEP_TOPK_SQL,
    "dedup_redelivered_requests": UNIQUE_RECORDS_SQL,
    "status_counts_per_hour": STATUS_COUNTS_SQL,
    "backend_errors_per_hour": BACKEND_ERRORS_SQL,
    "bytes_per_client_day": BYTES_PER_CLIENT_DAY_SQL,
    "slowest_requests_per_day": SLOWEST_REQUESTS_SQL,
    "backend_latency_percentiles": BACKEND_LATENCY_SQL,
    "requests_per_window": REQUESTS_PER_WINDOW_SQL,
    "requests_per_minute": REQUESTS_PER_MINUTE_SQL,
    "top_urls_per_window": TOP_URLS_SQL,
    "busiest_clients_per_hour": BUSIEST_CLIENTS_SQL,
    "event_sessions_6h": EVENT_SESSIONS_6H_SQL,
    "event_average_session": EVENT_AVERAGE_SQL,
    "event_engaged_top10": EVENT_ENGAGED_SQL,
}
