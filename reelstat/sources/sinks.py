"""Writing job outputs as parquet tables.

Jobs write into folders that must not exist yet, so a job never replaces
data it did not make. Streaming batches are published with
``reelstat.streaming.published``.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new parquet table at ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(outputs: Mapping[str, DataFrame], parallel: int = 4) -> None:
    """Write independent tables (``path -> DataFrame``) as concurrent Spark jobs.

    Each write is its own job submitted from its own thread, so the
    scheduler runs them side by side and small reports fill the cores a
    larger one leaves idle in its last tasks. Every write is attempted; the
    first error is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        futures = [pool.submit(write_table, df, path) for path, df in outputs.items()]
    for future in futures:
        future.result()


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table and return the table: later steps read the
    written files instead of recomputing the plan (a durable lineage cut)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
