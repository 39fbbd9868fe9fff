"""Visit-counter reports over the request log (``<folder>/visit_requests.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import profiling, requests
from reelstat.sources.tables import read_table

REQUESTS = "visit_requests"


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)


def visit_total(spark: SparkSession, folder: str) -> DataFrame:
    """Current counter value: distinct successful increment requests."""
    return requests.counter_total(request_log(spark, folder))


def visit_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counter value right after each increment, as the service answered it."""
    return requests.running_visits(request_log(spark, folder))


def visits_per_pod(spark: SparkSession, folder: str) -> DataFrame:
    """Increments served by each pod."""
    return requests.visits_by(request_log(spark, folder), "pod_name")


def daily_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Increments per day and the counter value at each day's end."""
    return requests.daily_visits(request_log(spark, folder))


def stats_read_values(spark: SparkSession, folder: str) -> DataFrame:
    """The counter value each successful stats read would have shown."""
    return requests.stats_read_values(request_log(spark, folder))


def pod_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, server errors and their share per pod and day."""
    return requests.pod_error_rates(request_log(spark, folder))


def endpoint_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint, method and status, exposing misspelt paths."""
    return requests.endpoint_status_counts(request_log(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids delivered more than once, how often, and whether copies differ."""
    return requests.duplicate_deliveries(request_log(spark, folder))


def request_log_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value profile of the raw request log."""
    return profiling.missing_profile(request_log(spark, folder), with_text=False)


def approx_distinct_sessions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitor sessions per day."""
    return requests.approx_sessions_per_day(request_log(spark, folder))


def request_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles per endpoint, method and day."""
    return requests.latency_percentiles(request_log(spark, folder))


def visitor_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's visits, which end with a pause of over 30 minutes."""
    return requests.visitor_visits(request_log(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each week's new visitors come back in later weeks."""
    return requests.visitor_retention(request_log(spark, folder))
