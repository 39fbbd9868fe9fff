"""Jobs over the movie CSV exports (``<folder>/movie_csv_lines.parquet``).

The export lines are parsed once per job (see ``reelstat.sources.exports``);
jobs that produce several outputs write the parsed records first and read
them back, so the quote-state scan runs once and a lost executor never
forces it to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.missing import is_missing
from reelstat.operators import cleaning, profiling, ranking, snapshot, stats, trends
from reelstat.session import cut_lineage, new_run_folder
from reelstat.sources import exports
from reelstat.sources.ordered_files import write_ordered_files
from reelstat.sources.sinks import write_and_reread, write_table, write_tables
from reelstat.sources.tables import read_table

LINES = "movie_csv_lines"


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def parsed_exports(spark: SparkSession, folder: str) -> DataFrame:
    return exports.parse_records(exports.export_records(export_lines(spark, folder)))


# --- ingest ------------------------------------------------------------------


def ingest_exports(parsed: DataFrame, output: str) -> DataFrame:
    """Write good rows to ``output/movies`` and bad records to
    ``output/quarantine``; return the movies table."""
    spark = parsed.sparkSession
    records = write_and_reread(parsed, f"{output}/parsed_records")
    write_table(exports.quarantined(records), f"{output}/quarantine")
    write_table(exports.good_movies(records), f"{output}/movies")
    return spark.read.parquet(f"{output}/movies")


def movie_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export files, quarantine malformed records, write and return the typed movies."""
    return ingest_exports(parsed_exports(spark, folder), new_run_folder(spark, "movie-csv-ingest"))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed export records: file, first line number, field count
    (-1 when a quote never closes) and the record text, for repair."""
    return exports.quarantined(parsed_exports(spark, folder))


# --- per-file quality reports ------------------------------------------------


def quarantine_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: good_records, bad_records and lines (header and blank lines included)."""
    per_file_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    per_file_records = parsed.groupBy("file_name").agg(
        F.count_if(F.col("good")).cast("bigint").alias("good_records"),
        F.count_if(~F.col("good")).cast("bigint").alias("bad_records"),
    )
    joined = per_file_lines.join(per_file_records, on="file_name", how="left")
    return joined.select(
        "file_name",
        F.coalesce("good_records", F.lit(0)).cast("bigint").alias("good_records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        "lines",
    )


def csv_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Good and malformed records per export file."""
    return quarantine_report(export_lines(spark, folder), parsed_exports(spark, folder))


def missing_profile_by_file(movies: DataFrame, columns: list[str] = exports.EXPORT_COLUMNS) -> DataFrame:
    """Per file and column: records, missing_count and missing_ratio, in one aggregate."""
    counts = movies.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(is_missing(F.col(c), movies.schema[c].dataType)).cast("bigint").alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(columns)]
    )
    long = counts.select("file_name", "records", F.inline(entries))
    return long.select(
        "file_name",
        "column_name",
        "records",
        "missing_count",
        (F.col("missing_count") / F.col("records")).alias("missing_ratio"),
    )


def csv_missing_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value profile of every export file's parsed records."""
    return missing_profile_by_file(exports.good_movies(parsed_exports(spark, folder)))


# --- whole jobs --------------------------------------------------------------


def run_movie_analysis(parsed: DataFrame, output: str) -> DataFrame:
    """The analysis run: ingest, profile, clean, describe and the four reports.

    Writes under ``output``: parsed_records, quarantine, movies,
    missing_profile, cleaning_audit, movies_cleaned, rating_statistics,
    country_leaderboard, popular_top_rated, yearly_trend, best_per_country.
    Reports that depend only on the same input are written as concurrent
    jobs. Returns the cleaned movies table. Errors propagate.
    """
    movies = ingest_exports(parsed, output)
    write_tables(
        {
            f"{output}/missing_profile": profiling.missing_profile(movies),
            f"{output}/cleaning_audit": cleaning.cleaning_audit(movies),
            f"{output}/movies_cleaned": cleaning.clean_movies(movies),
        }
    )
    cleaned = parsed.sparkSession.read.parquet(f"{output}/movies_cleaned")
    popular = ranking.top_rows(
        cleaned,
        F.col("rating_score") >= 9.0,
        [F.col("rating_count").desc_nulls_last(), F.col("movie_id").asc(), F.col("file_name").asc()],
        ["movie_id", "title", "rating_score", "rating_count", "directors", "year"],
    )
    write_tables(
        {
            f"{output}/rating_statistics": stats.describe_columns(cleaned, ["rating_score", "rating_count"]),
            f"{output}/country_leaderboard": ranking.group_leaderboard(cleaned, "countries"),
            f"{output}/popular_top_rated": popular,
            f"{output}/yearly_trend": trends.yearly_trend(cleaned),
            f"{output}/best_per_country": ranking.best_per_group(
                cleaned, "countries", ["movie_id", "title", "rating_score", "rating_count"]
            ),
        }
    )
    return cleaned


def movie_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole analysis run over the export files; returns the cleaned movies."""
    return run_movie_analysis(parsed_exports(spark, folder), new_run_folder(spark, "movie-analysis"))


def trend_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark run: parse, impute without fallback, drop rows lacking genres,
    then titled movies and mean score per release year, in year order."""
    movies = cut_lineage(exports.good_movies(parsed_exports(spark, folder)))
    cleaned = cleaning.clean_movies(movies, fallback=None)
    return trends.yearly_title_trend(cleaned)


def csv_inferred_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """The column types that inference gives the export files, and what turns numbers into strings."""
    return exports.inferred_types(exports.text_fields(exports.export_records(export_lines(spark, folder))))


def write_daily_exports(movies: DataFrame, output: str) -> DataFrame:
    """Write ``movies`` as daily export files below ``output/files``; return their
    records, which are kept as a table in ``output/records``."""
    records = write_and_reread(exports.export_records_by_day(movies), f"{output}/records")
    write_ordered_files(records, f"{output}/files", order="record_no", line="record")
    return records


def movie_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current movies as daily CSV export files that the ingest jobs can read."""
    movies = snapshot.latest_versions(read_table(spark, folder, "movie_catalog"), "movie_id", "crawled_at")
    return write_daily_exports(movies, new_run_folder(spark, "movie-csv-export"))
