"""Reference SQL (DuckDB dialect) for the reports over the shared tables."""

from reelstat.plans.words_sql import TOKEN_SPLIT

_DOC_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_MISSING = "({c} IS NULL OR CAST({c} AS VARCHAR) = '' OR lower(CAST({c} AS VARCHAR)) IN ('nan', 'null', '\\n'))"

EVENT_TOTAL_SQL = "SELECT count(*) AS total FROM events"

EVENT_RUNNING_COUNT_SQL = """
SELECT event_id, ts, row_number() OVER (ORDER BY ts ASC NULLS LAST, event_id ASC) AS running_count FROM events
"""

DAILY_EVENT_COUNTS_SQL = """
WITH per_day AS (SELECT CAST(ts AS DATE) AS day, count(*) AS events FROM events GROUP BY 1)
SELECT day, events, CAST(sum(events) OVER (ORDER BY day ASC NULLS LAST) AS BIGINT) AS cumulative_events
FROM per_day ORDER BY day ASC NULLS LAST
"""

DOCUMENTS_MISSING_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM documents), per_col AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_MISSING.format(c=c)}) AS BIGINT) AS missing_count FROM documents"
        for c in _DOC_COLUMNS
    )
    + ") SELECT column_name, missing_count, CASE WHEN n = 0 THEN NULL ELSE missing_count / n END AS missing_ratio,"
    " CASE WHEN n = 0 THEN NULL ELSE"
    " CAST((2 * CAST(missing_count AS HUGEINT) * 1000000 + n) // (2 * n) // 10000 AS VARCHAR) || '.' ||"
    " lpad(CAST((2 * CAST(missing_count AS HUGEINT) * 1000000 + n) // (2 * n) % 10000 AS VARCHAR), 4, '0') || '%' END"
    " AS missing_pct_text FROM per_col, t"
)

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({TOKEN_SPLIT.format(text="text")}) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word ORDER BY count DESC, word ASC LIMIT 10
"""

EVENT_COUNTER_STREAM_SQL = EVENT_TOTAL_SQL
