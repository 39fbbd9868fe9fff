"""Descriptive statistics: per column, per group, and approximate quantiles.

All are single aggregates: partial aggregation runs map-side, so a group
holding a third of the rows costs one combined row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numbers import as_double


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: mean, sample stddev (NULL below two values), min, max.

    All statistics are doubles over the column's non-NULL values, computed
    for every column in one pass.
    """
    aggs = []
    for i, name in enumerate(columns):
        value = as_double(F.col(name))
        aggs += [
            F.avg(value).alias(f"_mean{i}"),
            F.stddev_samp(value).alias(f"_sd{i}"),
            F.min(value).alias(f"_min{i}"),
            F.max(value).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_sd{i}").alias("stddev"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def grouped_statistics(df: DataFrame, key: str, score: str = "rating_score", votes: str = "rating_count") -> DataFrame:
    """Per group: movie_count, score mean/stddev/min/max and mean of non-NULL votes."""
    value = as_double(F.col(score))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg(value).alias("score_mean"),
        F.stddev_samp(value).alias("score_stddev"),
        F.min(value).alias("score_min"),
        F.max(value).alias("score_max"),
        F.avg(as_double(F.col(votes))).alias("votes_mean"),
    )


def grouped_quantiles(
    df: DataFrame,
    key: str,
    value: str = "rating_score",
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value``.

    ``percentile_approx`` keeps a bounded sketch per group and per task
    (relative rank error 1/accuracy) and returns values that occur in the
    group.
    """
    quantiles = F.percentile_approx(as_double(F.col(value)), list(probabilities), accuracy)
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("movie_count"), quantiles.alias("_q"))
    return grouped.select(key, "movie_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
