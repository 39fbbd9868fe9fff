"""Global positions in a total order, computed without a single-task window.

A window ordered over the whole table (``row_number() OVER (ORDER BY ...)``)
moves every row into one task. Instead the rows are range-partitioned on the
order keys (Spark samples the keys, so a hot key range is spread over many
tasks), sorted inside each partition and numbered there; each partition's
offset is the number of rows in the partitions before it, taken from a
table with one row per partition (a broadcast bounded by the partition
count). This is the DataFrame form of ``RDD.zipWithIndex``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows equal in every order key receive consecutive positions in any order.
    The numbered rows are written once as a reliable checkpoint in the shared
    folder, so the partition sizes and the rows they offset come from the
    same range partitioning even if a stage is recomputed. The explicit
    partition count keeps adaptive execution from merging range partitions.
    """
    count = _partition_count(df, partitions)
    ranged = df.repartitionByRange(count, *order).sortWithinPartitions(*order)
    numbered = cut_lineage(ranged.withColumn("_reelstat_id", F.monotonically_increasing_id()))
    tagged = numbered.select(
        "*",
        F.shiftrightunsigned("_reelstat_id", _ROW_BITS).alias("_reelstat_part"),
        (F.col("_reelstat_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_reelstat_idx"),
    )
    sizes = tagged.groupBy("_reelstat_part").agg(F.count(F.lit(1)).alias("_reelstat_rows"))
    before = Window.orderBy("_reelstat_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_reelstat_part", F.coalesce(F.sum("_reelstat_rows").over(before), F.lit(0)).alias("_reelstat_offset")
    )
    joined = tagged.join(F.broadcast(offsets), on="_reelstat_part")
    position = (F.col("_reelstat_offset") + F.col("_reelstat_idx") + F.lit(1)).cast("bigint")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], position.alias(name))


def count_preceding(
    df: DataFrame, order: Sequence[Column | str], is_event: Column, name: str, partitions: int | None = None
) -> DataFrame:
    """For every row that is not an event: ``name``, the number of event rows
    before it in ``order``. Event rows (``is_event`` true) are not returned.

    One range-partitioned numbering serves both counts. Within a partition a
    row's index among all rows minus its index among the non-event rows is
    the number of events before it there; the events of earlier partitions
    come from a table with one row per partition. The second index is a row
    id over the non-event rows of the checkpointed numbering, whose
    partitions and row order a filter keeps.
    """
    count = _partition_count(df, partitions)
    flagged = df.withColumn("_reelstat_event", F.coalesce(is_event, F.lit(False)))
    ranged = flagged.repartitionByRange(count, *order).sortWithinPartitions(*order)
    numbered = cut_lineage(ranged.withColumn("_reelstat_id", F.monotonically_increasing_id()))
    tagged = numbered.select(
        "*",
        F.shiftrightunsigned("_reelstat_id", _ROW_BITS).alias("_reelstat_part"),
        (F.col("_reelstat_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_reelstat_idx"),
    )
    per_part = tagged.groupBy("_reelstat_part").agg(F.count_if("_reelstat_event").alias("_reelstat_events"))
    before = Window.orderBy("_reelstat_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_reelstat_part", F.coalesce(F.sum("_reelstat_events").over(before), F.lit(0)).alias("_reelstat_offset")
    )
    probes = tagged.where(~F.col("_reelstat_event")).withColumn(
        "_reelstat_probe", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    joined = probes.join(F.broadcast(offsets), on="_reelstat_part")
    preceding = (F.col("_reelstat_offset") + F.col("_reelstat_idx") - F.col("_reelstat_probe")).cast("bigint")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], preceding.alias(name))
