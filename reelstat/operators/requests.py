"""The visit counter and request-log checks over an HTTP request log.

The counter service answers ``POST /api/increment`` by incrementing one
global counter and ``GET /api/stats`` by reading it. A request log row is
one delivery of a request; a request may be delivered more than once, and
all deliveries carry the same ``request_id``. Counting distinct request ids
therefore counts requests, however often they were delivered and however
late they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.counters import with_running_total
from reelstat.operators.ordering import count_preceding, with_position

# Requests that change or read the counter: exact path, method and success status.
INCREMENT_ENDPOINT = "/api/increment"
INCREMENT_METHOD = "POST"
STATS_ENDPOINT = "/api/stats"
STATS_METHOD = "GET"
SUCCESS_STATUS = 200


def successful(requests: DataFrame, endpoint: str, method: str) -> DataFrame:
    """Rows with exactly this path and method and status 200 (case and slashes matter)."""
    return requests.where(
        (F.col("endpoint") == endpoint) & (F.col("method") == method) & (F.col("status") == SUCCESS_STATUS)
    )


def increments(requests: DataFrame) -> DataFrame:
    return successful(requests, INCREMENT_ENDPOINT, INCREMENT_METHOD)


def stats_reads(requests: DataFrame) -> DataFrame:
    return successful(requests, STATS_ENDPOINT, STATS_METHOD)


def one_row_per_request(requests: DataFrame, *columns: str) -> DataFrame:
    """``request_id`` and ``columns``, one row per request: deliveries are copies,
    so equal rows collapse in a hash aggregate, without a sort."""
    return requests.select("request_id", *columns).distinct()


def counter_total(requests: DataFrame) -> DataFrame:
    """One row: visits, the number of distinct successful increment requests."""
    return increments(requests).agg(F.count_distinct("request_id").alias("visits"))


def visits_by(requests: DataFrame, key: str) -> DataFrame:
    """Distinct successful increment requests per value of ``key``."""
    return increments(requests).groupBy(key).agg(F.count_distinct("request_id").alias("visits"))


def daily_visits(requests: DataFrame) -> DataFrame:
    """Increments per calendar day of ``ts`` and the counter value at each day's end."""
    per_day = increments(requests).groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("request_id").alias("visits")
    )
    return with_running_total(per_day, F.col("day"), "visits", "cumulative_visits").orderBy("day")


def running_visits(requests: DataFrame) -> DataFrame:
    """The counter value right after each increment, in (ts, request_id) order."""
    distinct = one_row_per_request(increments(requests), "ts")
    return with_position(distinct, [F.col("ts"), F.col("request_id")], "visits")


def stats_read_values(requests: DataFrame) -> DataFrame:
    """For each successful stats read: the increments with ts at or before its ts.

    Increments and reads are merged into one (ts, kind, request_id) order,
    increments first at equal ts; a read's value is the number of
    increments before it in that order, from one ordered numbering.
    """
    incs = one_row_per_request(increments(requests), "ts").withColumn("_kind", F.lit(0))
    reads = one_row_per_request(stats_reads(requests), "ts").withColumn("_kind", F.lit(1))
    counted = count_preceding(
        incs.unionByName(reads), [F.col("ts"), F.col("_kind"), F.col("request_id")], F.col("_kind") == 0, "visits"
    )
    return counted.select("request_id", "ts", "visits")


def pod_error_rates(requests: DataFrame) -> DataFrame:
    """Per pod and day: distinct requests, server errors (5xx) and their share."""
    distinct = one_row_per_request(requests, "pod_name", "ts", "status")
    per_pod_day = distinct.groupBy("pod_name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).cast("bigint").alias("server_errors"),
    )
    return per_pod_day.withColumn("error_share", F.col("server_errors") / F.col("requests"))


def endpoint_status_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per (endpoint, method, status) as sent."""
    return requests.groupBy("endpoint", "method", "status").agg(F.count_distinct("request_id").alias("requests"))


def duplicate_deliveries(requests: DataFrame) -> DataFrame:
    """Request ids delivered two or more times, and whether the copies differ.

    Deliveries are counted on the id alone; only ids that repeat, few in any
    log, have their whole rows compared (NULL = NULL and NaN = NaN, as in any
    Spark grouping).
    """
    repeated = requests.groupBy(F.col("request_id").alias("_id")).agg(F.count(F.lit(1)).alias("deliveries"))
    repeated = repeated.where(F.col("deliveries") >= 2)
    versions = requests.join(repeated, F.col("request_id").eqNullSafe(F.col("_id"))).drop("_id").distinct()
    return versions.groupBy("request_id", "deliveries").agg((F.count(F.lit(1)) > 1).alias("conflicting"))


def approx_sessions_per_day(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL session ids per calendar day (HyperLogLog++)."""
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("session_id", relative_error).cast("double").alias("sessions_estimate")
    )


def latency_percentiles(
    requests: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per endpoint, method and day: distinct requests with a latency and the
    approximate latency percentiles (p50, p95, p99) of those requests.

    One row per request id is kept first, so repeated deliveries do not
    weigh twice; ``percentile_approx`` keeps a bounded sketch per group.
    """
    distinct = one_row_per_request(requests, "endpoint", "method", "ts", "latency_ms").where(
        F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms")
    )
    grouped = distinct.groupBy("endpoint", "method", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", list(probabilities), accuracy).alias("_p"),
    )
    names = [f"p{int(round(p * 100))}_ms" for p in probabilities]
    return grouped.select("endpoint", "method", "day", "requests", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def visitor_visits(requests: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: a visitor's requests, in order of ``ts``, that follow each other within ``gap``.

    One row per visit: session_id, visit_start, visit_end, requests and how many
    of these are increments. Requests without a session_id are left out.

    Requests within one slot as long as ``gap`` always belong together. They are
    counted per visitor and slot, combining in every task first, so the ordered
    step sees at most one row per slot of a visitor, however many requests it had.
    """
    is_increment = (
        (F.col("endpoint") == INCREMENT_ENDPOINT) & (F.col("method") == INCREMENT_METHOD) & (F.col("status") == SUCCESS_STATUS)
    )
    sent = requests.where(F.col("session_id").isNotNull()).withColumn("_increment", is_increment)
    slot = F.window("ts", gap)["start"].alias("_slot")  # without its end, which would be shuffled with it
    slots = one_row_per_request(sent, "session_id", "ts", "_increment").groupBy("session_id", slot).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("_increment").alias("increments"),
    )
    in_order = Window.partitionBy("session_id").orderBy("_first")
    starts = F.col("_first") > F.lag("_last").over(in_order) + F.expr(f"interval {gap}")
    visits = slots.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int"))
    visits = visits.withColumn("_visit", F.sum("_starts").over(in_order))
    return visits.groupBy("session_id", "_visit").agg(
        F.min("_first").alias("visit_start"),
        F.max("_last").alias("visit_end"),
        F.sum("requests").alias("requests"),
        F.sum("increments").cast("bigint").alias("increments"),
    ).drop("_visit")


def visitor_retention(requests: DataFrame) -> DataFrame:
    """Visitors of each first week who were there again in later weeks, and their share.

    Weeks start on Monday. A visitor's weeks are collected in one set, which holds
    at most one entry per week of the log.
    """
    weeks = requests.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.collect_set(F.to_date(F.date_trunc("week", "ts"))).alias("_weeks")
    )
    seen = weeks.select(F.array_min("_weeks").alias("first_week"), F.explode("_weeks").alias("_week"))
    later = (F.datediff("_week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = seen.groupBy("first_week", later).agg(F.count(F.lit(1)).alias("visitors"))
    # Week 0 has every visitor of the first week, so it is the largest count.
    newcomers = F.max("visitors").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("visitors") / newcomers)
