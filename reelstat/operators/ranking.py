"""Leaderboards, top-k lists and dense ranks within groups.

Design notes for skewed groups (one country may hold a third of the rows):

* Top-k per group uses a ranking window directly under the rank filter, so
  Spark plans a partial ``WindowGroupLimit`` before the shuffle: each map
  task forwards only its own top ranks of every group.
* The full dense rank never sorts a whole group in one task. It ranks the
  distinct (score, votes) pairs instead, split by score, and joins the rank
  back; those groups are bounded by the number of distinct values.
* Group-size filters are aggregates joined back as semi-joins; adaptive
  execution picks broadcast or sort-merge from the measured size and splits
  skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.numbers import as_double, round_half_up


def group_leaderboard(
    df: DataFrame,
    key: str,
    value: str = "rating_score",
    min_rows: int = 50,
    k: int = 10,
    digits: int = 2,
) -> DataFrame:
    """Top ``k`` groups by rounded mean ``value`` among groups of ``min_rows``+ rows.

    Columns: key, movie_count, avg_rating. NULL keys form one group. Ties on
    the rounded mean are broken by the key ascending, NULL last.
    """
    groups = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg(as_double(F.col(value))).alias("_mean"),
    )
    ranked = groups.where(F.col("movie_count") >= min_rows).select(
        key, "movie_count", round_half_up(F.col("_mean"), digits).alias("avg_rating")
    )
    return ranked.orderBy(F.col("avg_rating").desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_rows(df: DataFrame, condition: Column, order: Sequence[Column], columns: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows meeting ``condition`` in ``order`` (a top-k, no full sort)."""
    return df.where(condition).orderBy(*order).limit(k).select(*columns)


def large_groups(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Distinct non-NULL ``key`` values carried by at least ``min_rows`` rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .select(key)
    )


def rows_in_large_groups(df: DataFrame, key: str, min_rows: int = 100) -> DataFrame:
    """Rows whose non-NULL ``key`` has at least ``min_rows`` rows (a semi-join)."""
    return df.join(large_groups(df, key, min_rows), on=key, how="left_semi")


def ranking_order(score: str, votes: str) -> list[Column]:
    """Score descending, then votes descending with NULL last."""
    return [F.col(score).desc_nulls_last(), F.col(votes).desc_nulls_last()]


def top_dense_ranks(df: DataFrame, key: str, order: Sequence[Column], k: int = 3, rank_name: str = "rank") -> DataFrame:
    """Rows whose dense rank within ``key`` is at most ``k``, ties included.

    The filter sits directly on the window, which lets Spark prune each
    group to its top ranks on the map side.
    """
    window = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn(rank_name, F.dense_rank().over(window))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def dense_rank_within(df: DataFrame, key: str, score: str, votes: str, rank_name: str = "rank") -> DataFrame:
    """Dense rank of every row within ``key`` by score desc, then votes desc (NULL last).

    rank = (distinct pairs of the group with a higher score)
         + (dense rank of the votes among pairs with the same score).
    Only distinct pairs are windowed: per (key) over the distinct scores and
    per (key, score) over the distinct votes, never over all rows of a group.
    ``score`` must not be NULL.
    """
    pairs = df.select(key, score, votes).distinct()
    per_score = pairs.groupBy(key, score).agg(F.count(F.lit(1)).alias("_pairs"))
    higher = Window.partitionBy(key).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.select(key, score, F.coalesce(F.sum("_pairs").over(higher), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, score).orderBy(F.col(votes).desc_nulls_last())
    pair_rank = pairs.withColumn("_local", F.dense_rank().over(within))
    ranks = pair_rank.join(offsets, on=[key, score]).select(
        key, score, votes, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_name)
    )
    condition = (
        (df[key] == ranks[key]) & (df[score] == ranks[score]) & df[votes].eqNullSafe(ranks[votes])
    )
    return df.join(ranks, condition, "inner").select(df["*"], ranks[rank_name])


def best_per_group(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    score: str = "rating_score",
    votes: str = "rating_count",
    min_rows: int = 100,
    k: int = 3,
) -> DataFrame:
    """Top ``k`` dense ranks per non-NULL ``key`` with ``min_rows``+ rows, ordered by key and rank.

    The ranks are computed first (pruned map-side to each task's top ranks),
    then restricted to large groups: the group-size join runs on the small
    ranked set, not on the whole table.
    """
    rows = df.where(F.col(key).isNotNull())
    top = top_dense_ranks(rows, key, ranking_order(score, votes), k)
    eligible = large_groups(rows, key, min_rows)
    return top.join(eligible, on=key, how="left_semi").select(key, "rank", *columns).orderBy(key, "rank")
