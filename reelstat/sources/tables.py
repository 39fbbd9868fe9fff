"""Parquet tables of the application and their declared schemas.

A folder holds one ``<name>.parquet`` per table. Declared schemas are used
wherever Spark must not infer (streaming sources, CSV exports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Request log of the visit-counter service.
VISIT_REQUESTS_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "pod_name STRING, endpoint STRING, method STRING, status INT, "
    "latency_ms DOUBLE, session_id STRING, user_agent STRING"
)

# Crawled movie pages.
MOVIE_CATALOG_SCHEMA = (
    "movie_id BIGINT, title STRING, original_title STRING, year DOUBLE, "
    "rating_score DOUBLE, rating_count BIGINT, genres STRING, countries STRING, "
    "directors STRING, actors STRING, languages STRING, runtime STRING, "
    "summary STRING, crawled_at TIMESTAMP_NTZ"
)

# Physical lines of CSV export files.
MOVIE_CSV_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# Lines of plain-text files.
TEXT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"

# Shared event table: every row is one counter increment.
EVENTS_SCHEMA = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
    "value DOUBLE, props STRING"
)

SCHEMAS = {
    "visit_requests": VISIT_REQUESTS_SCHEMA,
    "movie_catalog": MOVIE_CATALOG_SCHEMA,
    "movie_csv_lines": MOVIE_CSV_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
