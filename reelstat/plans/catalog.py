"""Movie-catalog reports over a folder of tables (``<folder>/movie_catalog.parquet``).

Each function takes ``(spark, folder)`` and returns a lazy DataFrame. The
cleaned table is always derived the same way: impute missing scores with
the mean over every raw row (7.0 when that mean is NULL or 0), then drop
rows whose genres is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import cleaning, labels, people, profiling, ranking, search, snapshot, stats, trends
from reelstat.session import new_run_folder
from reelstat.sources.tables import read_table

CATALOG = "movie_catalog"
MOVIE_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "directors",
    "actors",
    "languages",
    "runtime",
    "summary",
    "crawled_at",
]


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_movies(catalog(spark, folder))


# --- profiling ---------------------------------------------------------------


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the movie table with type and nullability."""
    return profiling.schema_report(catalog(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty movies by movie_id, crawled_at, long text clipped."""
    return profiling.preview(catalog(spark, folder), ["movie_id", "crawled_at"], n=20, width=20)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the raw movie table and their share."""
    return profiling.missing_profile(catalog(spark, folder))


def missing_token_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column and placeholder kind."""
    return profiling.missing_breakdown(catalog(spark, folder))


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing cell, by movie_id, crawled_at and column name."""
    return profiling.missing_cells(catalog(spark, folder), ["movie_id", "crawled_at"])


def duplicate_crawl_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl rows stored more than once and their number of copies.

    Rows equal in (movie_id, crawled_at) are identical copies in this
    table, so those two columns identify a group of copies without
    shuffling the long text columns.
    """
    return profiling.duplicate_rows(catalog(spark, folder), ["movie_id", "crawled_at"])


# --- cleaning ----------------------------------------------------------------


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning, rows kept, rows removed for lacking genres."""
    return cleaning.cleaning_audit(catalog(spark, folder))


def score_imputation_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The mean score that cleaning uses for missing scores."""
    return cleaning.imputation_summary(catalog(spark, folder))


def rating_score_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's score with NULL and NaN replaced by the mean."""
    return cleaning.impute_mean(catalog(spark, folder)).select("movie_id", "crawled_at", "rating_score")


def movies_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Impute scores, then drop rows without genres."""
    return cleaned(spark, folder)


def movies_cleaned_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Like movies_cleaned, but placeholder strings count as NULL first."""
    return cleaning.clean_movies(catalog(spark, folder), strict=True)


def rating_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample stddev, min and max of score and votes after cleaning."""
    return stats.describe_columns(cleaned(spark, folder), ["rating_score", "rating_count"])


# --- analysis reports --------------------------------------------------------


def country_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best countries by rounded mean score among those with 50+ movies."""
    return ranking.group_leaderboard(cleaned(spark, folder), "countries")


def director_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best director credits by rounded mean score among those with 50+ movies."""
    return ranking.group_leaderboard(cleaned(spark, folder), "directors")


def genre_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best genre labels by rounded mean score among those with 50+ movies."""
    return ranking.group_leaderboard(cleaned(spark, folder), "genres")


def popular_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most-voted movies scoring at least 9.0."""
    return ranking.top_rows(
        cleaned(spark, folder),
        F.col("rating_score") >= 9.0,
        [F.col("rating_count").desc_nulls_last(), F.col("movie_id").asc(), F.col("crawled_at").asc()],
        ["movie_id", "title", "rating_score", "rating_count", "directors", "year", "crawled_at"],
    )


def best_per_country(spark: SparkSession, folder: str, min_rows: int = 100, k: int = 3) -> DataFrame:
    """Top three dense ranks per country with 100+ movies, ordered by country and rank."""
    return ranking.best_per_group(
        cleaned(spark, folder),
        "countries",
        ["movie_id", "title", "rating_score", "rating_count"],
        min_rows=min_rows,
        k=k,
    )


def country_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every cleaned movie within its country."""
    movies = cleaned(spark, folder).where(F.col("countries").isNotNull())
    ranked = ranking.dense_rank_within(movies, "countries", "rating_score", "rating_count")
    return ranked.select("countries", "movie_id", "crawled_at", "rank")


def movies_in_large_countries(spark: SparkSession, folder: str, min_rows: int = 100) -> DataFrame:
    """Cleaned movies of countries with at least 100 cleaned movies."""
    movies = cleaned(spark, folder)
    return ranking.rows_in_large_groups(movies, "countries", min_rows).select(
        "movie_id", "crawled_at", "countries", "title", "rating_score", "rating_count"
    )


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rounded mean score per release year 1990..2024."""
    return trends.yearly_trend(cleaned(spark, folder))


def yearly_title_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Titled movies and unrounded mean score per release year, imputed without fallback."""
    movies = cleaning.clean_movies(catalog(spark, folder), fallback=None)
    return trends.yearly_title_trend(movies)


def country_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rounded mean score per country and release year."""
    return trends.group_year_trend(cleaned(spark, folder), "countries")


def top_rated_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top three dense ranks per release year by score, then votes."""
    return trends.top_per_year(cleaned(spark, folder), ["movie_id", "title", "rating_score", "rating_count"])


def country_rating_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Score and vote statistics per country."""
    return stats.grouped_statistics(cleaned(spark, folder), "countries")


def approx_rating_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score quartiles per non-NULL country."""
    movies = cleaned(spark, folder).where(F.col("countries").isNotNull())
    return stats.grouped_quantiles(movies, "countries")


# --- current snapshot --------------------------------------------------------


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per movie: its most recently crawled version."""
    return snapshot.latest_versions(catalog(spark, folder), "movie_id", "crawled_at")


def snapshot_country_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Country leaderboard over the current snapshot (each movie once).

    Only the columns the leaderboard needs are carried into the newest-crawl
    step; rows equal in (movie_id, crawled_at) are identical copies, so the
    projection does not change which version wins.
    """
    needed = catalog(spark, folder).select("movie_id", "crawled_at", "rating_score", "genres", "countries")
    current = snapshot.latest_versions(needed, "movie_id", "crawled_at")
    return ranking.group_leaderboard(cleaning.clean_movies(current), "countries")


# --- SQL over the cleaned table ----------------------------------------------

COUNTRY_SEARCH_SQL = """
SELECT movie_id, crawled_at, title, countries, year, rating_score, rating_count
FROM {movies}
WHERE array_contains(split(countries, ' / '), :country)
  AND year BETWEEN :first_year AND :last_year
  AND rating_score >= :min_score
"""


def sql_over_movies(spark: SparkSession, movies: DataFrame, query: str, values: dict[str, object] | None = None) -> DataFrame:
    """Run a caller's SQL, which names the table ``{movies}`` and its values ``:name``.

    Values are passed apart from the text, so they are only ever data, and no
    view of the session is replaced.
    """
    return spark.sql(query, args=values or {}, movies=movies)


def movies_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned movies and voted movies per decade, asked in SQL."""
    query = """
    SELECT CAST(floor(year / 10) * 10 AS INT) AS decade, count(*) AS movies, count_if(rating_count >= :votes) AS voted
    FROM {movies} WHERE year BETWEEN 1900 AND 2100 GROUP BY ALL ORDER BY decade
    """
    return sql_over_movies(spark, cleaned(spark, folder), query, {"votes": 1000})


def search_country(
    spark: SparkSession,
    folder: str,
    country: str = "United States",
    first_year: int = 1990,
    last_year: int = 2024,
    min_score: float = 9.0,
) -> DataFrame:
    """Highly rated cleaned movies that list ``country``."""
    values = {"country": country, "first_year": first_year, "last_year": last_year, "min_score": min_score}
    return sql_over_movies(spark, cleaned(spark, folder), COUNTRY_SEARCH_SQL, values)


def movies_constant_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled row with constants for missing scores, votes and countries."""
    return cleaning.fill_constant(catalog(spark, folder), {"rating_score": 7.0, "rating_count": 0, "countries": "unknown"})


# --- histories and labels ----------------------------------------------------

LABEL_KINDS = {"genres": "genre", "countries": "country", "directors": "director", "actors": "actor"}


def movie_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each movie's score and votes moved between crawls, with periods of validity."""
    return snapshot.rating_history(catalog(spark, folder))


def movie_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current movie and single genre, country, director or actor."""
    return labels.cell_labels(current_snapshot(spark, folder), "movie_id", LABEL_KINDS)


# --- people and search -------------------------------------------------------

SEARCHED = ["title", "genres", "countries", "directors", "actors", "summary"]
PHRASES = ["Hong Kong martial arts", "turijutu, PESUBREM", "dra shi"]


def people_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per director or actor of the current movies."""
    needed = catalog(spark, folder).select("movie_id", "crawled_at", "year", "rating_score", "directors", "actors")
    return people.people_profiles(snapshot.latest_versions(needed, "movie_id", "crawled_at"))


def movie_search(spark: SparkSession, folder: str, phrases: list[str] = PHRASES, k: int = 10) -> DataFrame:
    """Index the words of the current movies, then answer ``phrases`` from the index."""
    needed = catalog(spark, folder).select("movie_id", "crawled_at", *SEARCHED)
    movies = snapshot.latest_versions(needed, "movie_id", "crawled_at")
    path = new_run_folder(spark, "movie-index")
    search.write_index(movies, "movie_id", SEARCHED, ["title"], path)
    return search.search_index(spark, path, "movie_id", phrases, k)
