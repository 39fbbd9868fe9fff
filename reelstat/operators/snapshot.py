"""Latest version per key, for crawled pages that are re-crawled and repeated.

``latest_versions`` is a grouped ``max_by`` (partially aggregated map-side,
so a key with very many versions costs one buffer per task), not a window
that would sort every version of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str] | str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version must be identical copies (then any one is
    the version). NULLs of the latest row are kept, never filled from older
    rows. Column order is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(version)).alias("_v"))
    return latest.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_v.`{c}`").alias(c) for c in df.columns])


def _change(now: Column, before: Column) -> Column:
    """The difference; NULL where either value is NULL or NaN."""
    return F.when(~F.isnan(now) & ~F.isnan(before), now - before)


def rating_history(pages: DataFrame) -> DataFrame:
    """Every crawl of a movie's rating with the time it was replaced and the change since the crawl before.

    Copies of a crawl collapse in a hash aggregate first, so that the ordered
    step sees each crawl of a movie once.
    """
    crawls = pages.select("movie_id", "crawled_at", "rating_score", "rating_count").distinct()
    in_order = Window.partitionBy("movie_id").orderBy("crawled_at")
    return crawls.select(
        "movie_id",
        "crawled_at",
        F.lead("crawled_at").over(in_order).alias("valid_to"),
        "rating_score",
        "rating_count",
        _change(F.col("rating_score"), F.lag("rating_score").over(in_order)).alias("score_change"),
        (F.col("rating_count") - F.lag("rating_count").over(in_order)).alias("votes_gained"),
    )
