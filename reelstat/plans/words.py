"""Word-count reports over text lines (``<folder>/text_lines.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import words
from reelstat.sources.tables import read_table

LINES = "text_lines"


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with its line id and 1-based position."""
    return words.line_tokens(text_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return words.word_counts(words.tokens(text_lines(spark, folder), "line"))


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each text file."""
    return words.top_words_per_group(words.tokens(text_lines(spark, folder), "line", keep=["file_name"]), "file_name")


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences and exact distinct words."""
    return words.distinct_word_count(words.tokens(text_lines(spark, folder), "line"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words."""
    return words.approx_distinct_words(words.tokens(text_lines(spark, folder), "line"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words with their counts."""
    return words.approx_top_words(words.tokens(text_lines(spark, folder), "line"))


def characteristic_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return words.characteristic_words(words.tokens(text_lines(spark, folder), "line", keep=["file_name"]), "file_name")
