"""Jobs that read folders of files rather than tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import words
from reelstat.sources import exports
from reelstat.sources.files import read_csv_inferred, read_first_available, read_text_lines


def word_count_job(spark: SparkSession, text_folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whitespace-separated words of every text file
    below ``text_folder``, ordered by count desc, then word. Read errors
    propagate."""
    lines = read_text_lines(spark, text_folder)
    return words.top_words(words.word_counts(words.tokens(lines, "value")), k)


def csv_scan_inferred(spark: SparkSession, csv_folder: str) -> DataFrame:
    """The export files below ``csv_folder`` read as headed CSV with inferred types."""
    return read_csv_inferred(spark, csv_folder, recursiveFileLookup="true", pathGlobFilter="*.csv")


def _exports_from(spark: SparkSession, location: str) -> DataFrame:
    """Export lines from a folder of CSV files or from a parquet lines table."""
    if location.endswith(".parquet"):
        return spark.read.parquet(location)
    return exports.read_export_folder(spark, location)


def read_first_available_exports(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Ingest the movie exports from the first location that exists."""
    lines = read_first_available(spark, locations, _exports_from)
    return exports.ingest_export_lines(lines)


def first_available_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies from the export folder ``<folder>/exports`` if it exists, else
    from the export lines table of ``folder``."""
    root = folder.rstrip("/")
    return read_first_available_exports(spark, [f"{root}/exports", f"{root}/movie_csv_lines.parquet"])
