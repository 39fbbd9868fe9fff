"""Reports over the shared tables: the event table as a counter and documents.

``events``: every row is one counter increment, repeats and late rows
included. ``documents``: free text, profiled and word-counted like the
movie and text tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import counters, profiling, words
from reelstat.sources.tables import read_table


def event_total(spark: SparkSession, folder: str) -> DataFrame:
    """Counter total: the number of event rows."""
    return counters.total(read_table(spark, folder, "events"), "total")


def event_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counter value right after each event row, in (ts NULL last, event_id) order."""
    events = read_table(spark, folder, "events").select("event_id", "ts")
    return counters.running_count(events, [F.col("ts").asc_nulls_last(), F.col("event_id").asc()], "running_count")


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day and the running counter at each day's end (NULL day last)."""
    return counters.daily_counts(read_table(spark, folder, "events"), "ts", "events", "cumulative_events")


def documents_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The movie missing-value profile applied unchanged to the documents table."""
    return profiling.missing_profile(read_table(spark, folder, "documents"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent whitespace-separated words of the documents' text."""
    docs = read_table(spark, folder, "documents")
    return words.top_words(words.word_counts(words.tokens(docs, "text")))
