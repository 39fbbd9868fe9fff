"""Exact deduplication against a persistent digest index.

The index is a parquet table bucketed and sorted by digest. A batch is
reduced to one row per digest, sort-merge anti-joined with the index, and
what is new is appended. Replaying a batch changes nothing, since the row
that stays is chosen by its id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import lower_ascii, materialise, text_of


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the digest index at ``path`` (created empty if new); returns its table name."""
    name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def add_documents(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Add ``docs`` (doc_id, text) to the index and say which rows stay.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. A text already indexed keeps its earlier owner; among new equal
    texts the largest doc_id stays. Rows repeating both id and text are one
    document, so all of them carry the same answer. Returns doc_id, keep_id,
    group_size (equal rows in ``docs``), kept and text_sha256.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(lower_ascii(text_of()), 256))
    prints = materialise(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")), "digests")
    groups = prints.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)
    owners = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    owners = materialise(owners, "digest-owners")
    return prints.join(owners, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
