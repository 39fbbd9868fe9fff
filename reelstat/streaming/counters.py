"""Live counters over streams: the visit counter, per-minute visits, event totals
and running word counts.

State lives in the query's checkpoint (Spark's state store), so a stop and
restart resumes counting without losing or recounting rows. No watermark is
used: late rows, however late, still count. The request-id state of the
visit counters therefore grows with the number of distinct requests; on a
cluster use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it lives on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.operators.requests import increments
from reelstat.operators.words import tokens
from reelstat.streaming.published import newest_per_key, publish_batches
from reelstat.streaming.sinks import start

VISITS_SCHEMA = "visits BIGINT"
TOTAL_SCHEMA = "total BIGINT"
MINUTE_VISITS_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, visits BIGINT"
WORD_COUNT_SCHEMA = "word STRING, count BIGINT"


def distinct_increments(requests: DataFrame) -> DataFrame:
    """Successful increment requests, each request id once across all batches."""
    return increments(requests).select("request_id", "ts").dropDuplicates(["request_id"])


def visit_counts(requests: DataFrame) -> DataFrame:
    """One row, visits: the counter over all requests seen so far."""
    return distinct_increments(requests).agg(F.count(F.lit(1)).alias("visits"))


def visits_per_minute(requests: DataFrame) -> DataFrame:
    """Distinct increments per one-minute event-time window of ``ts``."""
    counted = distinct_increments(requests).groupBy(F.window("ts", "1 minute")).agg(F.count(F.lit(1)).alias("visits"))
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "visits"
    )


def event_totals(events: DataFrame) -> DataFrame:
    """One row, total: every event row counts once."""
    return events.agg(F.count(F.lit(1)).alias("total"))


def running_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every word seen so far."""
    return tokens(lines, text).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def publish(
    aggregate: DataFrame,
    folder: str,
    checkpoint: str,
    key: Sequence[str],
    mode: str = "update",
    available_now: bool = True,
    fold_every: int = 100,
) -> StreamingQuery:
    """Run ``aggregate``, which has one row per ``key``, and publish the rows it
    updates after every batch.

    After every ``fold_every`` batches the published rows are folded into one per
    key, which rewrites the whole result: fold larger results less often.
    """
    writer = aggregate.writeStream.outputMode(mode).foreachBatch(publish_batches(folder, newest_per_key(key), fold_every))
    return start(writer, checkpoint, available_now)
