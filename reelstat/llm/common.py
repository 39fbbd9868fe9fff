"""Shared steps of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import new_run_folder
from reelstat.sources.sinks import write_and_reread

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
MOST_BITS = 1 << 28  # 32 MB


def text_of(column: str = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that to pure ASCII, and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_key() -> Column:
    """Identifies a row by id and text, so rows that repeat an id stay apart. NULL differs from any text."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws("|", doc_id, F.isnull("text").cast("string"), F.col("text"))))


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts its lineage."""
    return write_and_reread(df, new_run_folder(df.sparkSession, label))


def _key_bits(key: Column, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Bitmaps that are small enough to send to every row, and the condition under which
    one holds ``key``: always if it is among ``keys``, else by chance, about once in 30."""
    size = F.lit(min(32 * keys.count() + 1, MOST_BITS))
    place = lambda k: F.pmod(F.xxhash64(k), size)
    set_bits = keys.select(F.bitmap_bucket_number(place("_key")).alias("bucket"), F.bitmap_bit_position(place("_key")).alias("at"))
    bitmaps = set_bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
    return F.broadcast(bitmaps), (F.bitmap_bucket_number(place(key)) == bitmaps["bucket"]) & is_set


def rows_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, a written table of one column.

    Other rows are dropped where they are read, but for a few, so that a join
    of long texts with many keys shuffles little more than the texts it keeps.
    """
    keys = keys.toDF("_key")
    key = key.cast(keys.schema["_key"].dataType)
    bitmaps, held = _key_bits(key, keys)
    return rows.join(bitmaps, held, "left_semi").join(keys, key == keys["_key"], "left_semi")


def rows_not_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is NULL or not in ``keys``, a written table of one column.

    Most of them stay where they are read, as in ``rows_among``.
    """
    keys = keys.toDF("_key")
    key = key.cast(keys.schema["_key"].dataType)
    bitmaps, held = _key_bits(key, keys)
    unsure = rows.join(bitmaps, held, "left_semi").join(keys, key == keys["_key"], "left_anti")
    return rows.join(bitmaps, held, "left_anti").unionAll(unsure)


def draw_rows(rows: DataFrame, key: str | Column, n: int) -> DataFrame:
    """At most ``n`` rows, those with the least hashes of ``key``. Others are dropped
    where they are read, so that the order needs only about ``n`` rows."""
    place = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(2.0**53)
    share = 1.2 * n / max(rows.count(), 1)
    return rows.where(place < share).orderBy(place).limit(n)
