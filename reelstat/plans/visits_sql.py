"""Reference SQL (DuckDB dialect) for the visit-counter reports."""

_INCREMENT = "endpoint = '/api/increment' AND method = 'POST' AND status = 200"
_STATS_READ = "endpoint = '/api/stats' AND method = 'GET' AND status = 200"

_REQUEST_COLUMNS = [
    "request_id",
    "ts",
    "received_at",
    "pod_name",
    "endpoint",
    "method",
    "status",
    "latency_ms",
    "session_id",
    "user_agent",
]
_MISSING = "({c} IS NULL OR CAST({c} AS VARCHAR) = '' OR lower(CAST({c} AS VARCHAR)) IN ('nan', 'null', '\\n'))"

VISIT_TOTAL_SQL = f"SELECT count(DISTINCT request_id) AS visits FROM visit_requests WHERE {_INCREMENT}"

VISIT_RUNNING_COUNT_SQL = f"""
WITH inc AS (SELECT DISTINCT request_id, ts FROM visit_requests WHERE {_INCREMENT})
SELECT request_id, ts, row_number() OVER (ORDER BY ts, request_id) AS visits FROM inc
"""

VISITS_PER_POD_SQL = f"""
SELECT pod_name, count(DISTINCT request_id) AS visits FROM visit_requests WHERE {_INCREMENT} GROUP BY pod_name
"""

DAILY_VISIT_COUNTS_SQL = f"""
WITH per_day AS (
    SELECT CAST(ts AS DATE) AS day, count(DISTINCT request_id) AS visits
    FROM visit_requests WHERE {_INCREMENT} GROUP BY 1
)
SELECT day, visits, CAST(sum(visits) OVER (ORDER BY day) AS BIGINT) AS cumulative_visits FROM per_day ORDER BY day
"""

STATS_READ_VALUES_SQL = f"""
WITH inc AS (SELECT DISTINCT request_id, ts FROM visit_requests WHERE {_INCREMENT}),
     rd AS (SELECT DISTINCT request_id, ts FROM visit_requests WHERE {_STATS_READ})
SELECT rd.request_id, rd.ts, (SELECT count(*) FROM inc WHERE inc.ts <= rd.ts) AS visits FROM rd
"""

POD_ERROR_RATES_SQL = """
WITH r AS (SELECT DISTINCT request_id, pod_name, CAST(ts AS DATE) AS day, status FROM visit_requests)
SELECT pod_name, day, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_share
FROM r GROUP BY pod_name, day
"""

ENDPOINT_STATUS_COUNTS_SQL = """
SELECT endpoint, method, status, count(DISTINCT request_id) AS requests
FROM visit_requests GROUP BY endpoint, method, status
"""

DUPLICATE_DELIVERY_REPORT_SQL = (
    "SELECT request_id, count(*) AS deliveries, count(DISTINCT {"
    + ", ".join(f"'{c}': {c}" for c in _REQUEST_COLUMNS if c != "request_id")
    + "}) > 1 AS conflicting FROM visit_requests GROUP BY request_id HAVING count(*) >= 2"
)

REQUEST_LOG_MISSING_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM visit_requests), per_col AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_MISSING.format(c=c)}) AS BIGINT) AS missing_count FROM visit_requests"
        for c in _REQUEST_COLUMNS
    )
    + ") SELECT column_name, missing_count, CASE WHEN n = 0 THEN NULL ELSE missing_count / n END AS missing_ratio FROM per_col, t"
)

# Exact distinct sessions per day, the quantity the approximate report estimates.
EXACT_SESSIONS_PER_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT session_id) AS DOUBLE) AS sessions_estimate
FROM visit_requests GROUP BY 1
"""

VISITS_PER_MINUTE_STREAM_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       count(DISTINCT request_id) AS visits
FROM visit_requests WHERE {_INCREMENT} GROUP BY 1, 2
"""

FOLDED_VISITS_SQL = f"SELECT window_start, visits FROM ({VISITS_PER_MINUTE_STREAM_SQL})"

VISIT_COUNTER_STREAM_SQL = VISIT_TOTAL_SQL

REQUEST_LOG_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM visit_requests
) WHERE rn = 1
"""

VISITOR_VISITS_SQL = f"""
WITH sent AS (
    SELECT DISTINCT request_id, session_id, ts, coalesce({_INCREMENT}, FALSE) AS increment
    FROM visit_requests WHERE session_id IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, TRUE) AS starts
    FROM sent WINDOW w AS (PARTITION BY session_id ORDER BY ts, request_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY ts, request_id) AS visit FROM marked
)
SELECT session_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       count(*) FILTER (increment) AS increments
FROM numbered GROUP BY session_id, visit
"""

VISITOR_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT session_id, date_trunc('week', ts)::DATE AS week FROM visit_requests WHERE session_id IS NOT NULL),
firsts AS (SELECT *, min(week) OVER (PARTITION BY session_id) AS first_week FROM seen),
counts AS (
    SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors FROM firsts GROUP BY 1, 2
)
SELECT c.*, c.visitors / z.visitors AS share
FROM counts c JOIN counts z ON c.first_week = z.first_week AND z.weeks_later = 0
"""
