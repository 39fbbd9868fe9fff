"""Yearly trends of cleaned movies.

The year filter is applied to the stored double before truncation: 2024.5
is outside 1990..2024 and 1994.7 counts as 1994. NULL and NaN years fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numbers import as_double, round_half_up
from reelstat.operators.ranking import ranking_order, top_dense_ranks

FIRST_YEAR = 1990
LAST_YEAR = 2024


def in_year_range(year: Column, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> Column:
    value = as_double(year)
    return value.between(float(start), float(end)) & ~F.isnan(value)


def with_release_year(
    df: DataFrame, year: str = "year", start: int = FIRST_YEAR, end: int = LAST_YEAR, name: str = "release_year"
) -> DataFrame:
    """Rows whose year lies in [start, end], with the year truncated toward zero."""
    return df.where(in_year_range(F.col(year), start, end)).withColumn(name, as_double(F.col(year)).cast("int"))


def yearly_trend(df: DataFrame, score: str = "rating_score", **years) -> DataFrame:
    """release_year, count (all rows) and avg_rating (rounded half up to 2)."""
    return (
        with_release_year(df, **years)
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(as_double(F.col(score))).alias("_mean"))
        .select("release_year", "count", round_half_up(F.col("_mean")).alias("avg_rating"))
        .orderBy("release_year")
    )


def yearly_title_trend(df: DataFrame, title: str = "title", score: str = "rating_score", **years) -> DataFrame:
    """release_year, movie_count (non-NULL titles) and the unrounded avg_rating."""
    return (
        with_release_year(df, **years)
        .groupBy("release_year")
        .agg(F.count(F.col(title)).alias("movie_count"), F.avg(as_double(F.col(score))).alias("avg_rating"))
        .orderBy("release_year")
    )


def group_year_trend(df: DataFrame, key: str, score: str = "rating_score", **years) -> DataFrame:
    """key, release_year, movie_count and rounded avg_rating per group and year."""
    return (
        with_release_year(df, **years)
        .groupBy(key, "release_year")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg(as_double(F.col(score))).alias("_mean"))
        .select(key, "release_year", "movie_count", round_half_up(F.col("_mean")).alias("avg_rating"))
    )


def top_per_year(
    df: DataFrame, columns: Sequence[str], score: str = "rating_score", votes: str = "rating_count", k: int = 3, **years
) -> DataFrame:
    """Top ``k`` dense ranks per release year by score, then votes, ties kept."""
    ranked = top_dense_ranks(with_release_year(df, **years), "release_year", ranking_order(score, votes), k)
    return ranked.select("release_year", "rank", *columns)
