"""Streaming jobs run over a folder of tables until its rows are drained.

Each function reads one table of ``folder`` as a stream, runs the job with a
fresh checkpoint and output folder under the shared root, waits until every
available row is processed and returns the job's durable result. In
production the same ``reelstat.streaming`` functions run continuously
(``available_now=False``) against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import new_run_folder
from reelstat.sources.tables import EVENTS_SCHEMA, MOVIE_CATALOG_SCHEMA, TEXT_LINES_SCHEMA, VISIT_REQUESTS_SCHEMA
from reelstat.streaming import counters, ingest
from reelstat.streaming.published import counter_value, latest_published
from reelstat.streaming.sources import stream_table


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def visit_counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live visit counter over the request log; the value after all rows arrived."""
    run = new_run_folder(spark, "visit-counter-stream")
    requests = stream_table(spark, folder, "visit_requests", VISIT_REQUESTS_SCHEMA)
    _drain(counters.publish(counters.visit_counts(requests), f"{run}/counter", f"{run}/checkpoint", [], mode="complete"))
    return counter_value(spark, f"{run}/counter", "visits", counters.VISITS_SCHEMA)


def visits_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Increments per one-minute event-time window, late requests included."""
    run = new_run_folder(spark, "visits-per-minute-stream")
    requests = stream_table(spark, folder, "visit_requests", VISIT_REQUESTS_SCHEMA)
    _drain(counters.publish(counters.visits_per_minute(requests), f"{run}/windows", f"{run}/checkpoint", ["window_start"]))
    return latest_published(spark, f"{run}/windows", ["window_start"], counters.MINUTE_VISITS_SCHEMA)


def published_counter_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Increments per minute, read from folded results.

    Every batch publishes the windows it changed, and what was published is
    folded while the stream goes on, so reading the counter costs the same
    after any number of batches.
    """
    run = new_run_folder(spark, "folded-visits")
    requests = stream_table(spark, folder, "visit_requests", VISIT_REQUESTS_SCHEMA, files_per_batch=16)
    minutes = counters.visits_per_minute(requests)
    _drain(counters.publish(minutes, f"{run}/windows", f"{run}/checkpoint", ["window_start"], fold_every=1))
    read = latest_published(spark, f"{run}/windows", ["window_start"], counters.MINUTE_VISITS_SCHEMA)
    return read.select("window_start", "visits")


def event_counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live counter over the event table; the total after all rows arrived."""
    run = new_run_folder(spark, "event-counter-stream")
    events = stream_table(spark, folder, "events", EVENTS_SCHEMA)
    _drain(counters.publish(counters.event_totals(events), f"{run}/counter", f"{run}/checkpoint", [], mode="complete"))
    return counter_value(spark, f"{run}/counter", "total", counters.TOTAL_SCHEMA)


def word_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over arriving text lines."""
    run = new_run_folder(spark, "word-counts-stream")
    lines = stream_table(spark, folder, "text_lines", TEXT_LINES_SCHEMA)
    _drain(counters.publish(counters.running_word_counts(lines), f"{run}/counts", f"{run}/checkpoint", ["word"]))
    return latest_published(spark, f"{run}/counts", ["word"], counters.WORD_COUNT_SCHEMA)


def request_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the request log into a durable table, each request once."""
    run = new_run_folder(spark, "request-log-ingest")
    requests = stream_table(spark, folder, "visit_requests", VISIT_REQUESTS_SCHEMA)
    _drain(ingest.ingest_requests(requests, f"{run}/requests", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/requests")


def movie_snapshot_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current movie table from a stream of crawled pages."""
    run = new_run_folder(spark, "movie-snapshot-stream")
    pages = stream_table(spark, folder, "movie_catalog", MOVIE_CATALOG_SCHEMA)
    _drain(ingest.stream_movie_upserts(pages, f"{run}/movies", f"{run}/checkpoint"))
    return ingest.read_current_movies(spark, f"{run}/movies")


def movie_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the crawled pages into a durable current movie table and read it."""
    run = new_run_folder(spark, "movie-snapshot")
    pages = spark.read.schema(MOVIE_CATALOG_SCHEMA).parquet(f"{folder.rstrip('/')}/movie_catalog.parquet")
    ingest.upsert_batch(pages, f"{run}/movies", 0)
    return ingest.read_current_movies(spark, f"{run}/movies")


def movie_snapshot_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the current movie table's batch log into a base table and read it.

    The crawled pages are merged as one batch, the log is compacted, and the
    same pages then arrive again as a replayed delivery after the
    compaction. The read combines the base with that one newer batch and
    must equal the newest crawl of every movie.
    """
    run = new_run_folder(spark, "movie-snapshot-compaction")
    pages = spark.read.schema(MOVIE_CATALOG_SCHEMA).parquet(f"{folder.rstrip('/')}/movie_catalog.parquet")
    table = f"{run}/movies"
    ingest.upsert_batch(pages, table, 0)
    ingest.compact_movies(spark, table)
    ingest.upsert_batch(pages, table, 1)
    return ingest.read_current_movies(spark, table)
