"""Streaming sources: parquet tables read as streams with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the parquet files of ``folder`` (optionally those matching
    ``file_glob``) as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` stored as ``<folder>/<name>.parquet``, a single file
    or a folder of part files. The path is a pattern that only it matches,
    since a stream takes a plain path for a folder."""
    return stream_parquet(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema, None, files_per_batch)
