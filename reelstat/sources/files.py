"""Reading inputs from file locations: headed CSV with inferred types, text
folders line by line, and the first existing of several locations.

Locations are Hadoop URIs, so local paths, ``file://``, ``hdfs://`` and
object stores (``s3a://`` with its connector on the classpath) all work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Headed CSV files with column types inferred from the data.

    Inference scans the input once more before the query runs; pass
    ``samplingRatio`` to sample, or use a declared schema for large inputs.
    Other reader options (``multiLine``, ``escape``, ...) pass through.
    """
    reader = spark.read.option("header", True).option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_text_lines(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Every line of every text file below ``folder`` as column ``value``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.text(folder)


class NoInputLocation(FileNotFoundError):
    """None of the candidate input locations exists."""


def read_first_available(
    spark: SparkSession, locations: Sequence[str], read: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """``read`` the first location that exists, in the given order.

    A missing location moves on to the next one; any other error (a corrupt
    file, missing permissions) propagates. Raises ``NoInputLocation`` when no
    location exists.
    """
    for location in locations:
        try:
            return read(spark, location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise NoInputLocation(f"none of these input locations exists: {list(locations)}")
