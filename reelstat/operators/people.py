"""Profiles of the people who make movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.labels import cell_labels


def _number(column: str) -> Column:
    """The value, NULL where it is NaN, so that aggregates skip it."""
    return F.when(~F.isnan(column), F.col(column))


def people_profiles(movies: DataFrame) -> DataFrame:
    """One row per director or actor: movies by role, active years, mean score and colleagues.

    ``movies`` has one row per movie. A person is a name as written. The closest
    colleague shares most movies, the first by name among equals. What a profile
    needs of a movie travels with its credits, so the movies aren't joined again.
    """
    facts = F.struct("movie_id", _number("year").cast("int").alias("year"), _number("rating_score").alias("score"))
    credits = cell_labels(movies.select(facts.alias("movie"), "directors", "actors"), "movie", {"directors": "director", "actors": "actor"})
    roles = credits.groupBy("movie", F.col("label").alias("person")).agg(
        F.max((F.col("kind") == "director").cast("int")).alias("directed"), F.max((F.col("kind") == "actor").cast("int")).alias("acted")
    )
    profiles = roles.groupBy("person").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("directed").alias("directed"),
        F.sum("acted").alias("acted"),
        F.min("movie.year").alias("first_year"),
        F.max("movie.year").alias("last_year"),
        F.avg("movie.score").alias("avg_rating"),
    )
    casts = credits.groupBy("movie.movie_id").agg(F.collect_set("label").alias("cast"))
    pairs = casts.select(F.explode("cast").alias("person"), "cast").select("person", F.explode("cast").alias("other")).where("person <> other")
    shared = pairs.groupBy("person", "other").agg(F.count(F.lit(1)).alias("shared"))
    closest = shared.groupBy("person").agg(F.count(F.lit(1)).alias("colleagues"), F.min(F.struct((-F.col("shared")).alias("fewer"), F.col("other").alias("name"))).alias("first"))
    closest = closest.select("person", "colleagues", F.col("first.name").alias("closest_colleague"), (-F.col("first.fewer")).alias("shared_movies"))
    return profiles.join(closest, "person", "left").fillna(0, ["colleagues", "shared_movies"])
