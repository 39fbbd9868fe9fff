"""Counting increments: totals, per-day counts with running totals, running values.

An increment is one event row (event tables) or one distinct successful
increment request (request logs, see ``reelstat.operators.requests``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.ordering import with_position


def total(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def with_running_total(per_period: DataFrame, period: Column, count: str, name: str) -> DataFrame:
    """Add the cumulative sum of ``count`` over ``period`` order.

    ``per_period`` holds one row per period (for example one per calendar
    day), so this window is small by construction.
    """
    window = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.withColumn(name, F.sum(count).over(window).cast("bigint"))


def daily_counts(df: DataFrame, ts: str = "ts", count_name: str = "events", running_name: str = "cumulative_events") -> DataFrame:
    """Rows per calendar day of ``ts`` (as stored) and the running total.

    Rows with NULL ``ts`` form one row with day NULL, placed last.
    """
    per_day = df.groupBy(F.to_date(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias(count_name))
    return with_running_total(per_day, F.col("day").asc_nulls_last(), count_name, running_name).orderBy(
        F.col("day").asc_nulls_last()
    )


def running_count(df: DataFrame, order: Sequence[Column | str], name: str = "running_count") -> DataFrame:
    """The counter value right after each row: its 1-based position in ``order``."""
    return with_position(df, order, name)
