"""Profiling: schema report, ordered preview, missing-value profiles, copies.

Every profile is computed in a single pass over the input: one aggregate
with a conditional count per column, or one explode of the missing cells,
instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstat.functions.missing import is_missing, missing_kind
from reelstat.functions.numbers import percent_text, safe_ratio
from reelstat.functions.strings import clip

SCHEMA_REPORT_COLUMNS = "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, lower-case SQL type, nullability.

    This reads only the schema (metadata), never the rows.
    """
    rows = [
        (i + 1, field.name, field.dataType.simpleString().lower(), field.nullable)
        for i, field in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, SCHEMA_REPORT_COLUMNS)


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 20, width: int = 20) -> DataFrame:
    """First ``n`` rows in the stated order, string cells clipped to ``width``.

    Planned as a top-k (``TakeOrderedAndProject``): no full sort.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(
        *[
            clip(F.col(f.name), width).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _missing_counts(df: DataFrame) -> DataFrame:
    """One row: total rows and the missing count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs)


def missing_profile(df: DataFrame, with_text: bool = True) -> DataFrame:
    """Missing cells per column: column_name, missing_count, missing_ratio
    (NULL for an empty table) and, optionally, missing_pct_text ('12.3400%')."""
    counts = _missing_counts(df)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                F.col(f"_m{i}").alias("missing_count"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    long = counts.select("_total", F.inline(entries))
    cols = [
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        safe_ratio(F.col("missing_count"), F.col("_total")).alias("missing_ratio"),
    ]
    if with_text:
        cols.append(percent_text(F.col("missing_count"), F.col("_total")).alias("missing_pct_text"))
    return long.select(*cols)


def _cell_entries(df: DataFrame, value: callable) -> Column:
    """Array of (column_name, kind) structs for every cell of a row; kind is
    NULL for cells that are not missing. Explode it and keep non-NULL kinds
    (a filter after the explode runs in generated code)."""
    return F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), value(F.col(f"`{f.name}`"), f.dataType).alias("kind"))
            for f in df.schema.fields
        ]
    )


def missing_breakdown(df: DataFrame) -> DataFrame:
    """Missing cells per column and kind ('NULL', 'empty', 'nan', 'null', '\\n').

    Each row emits only its missing cells; the count is combined map-side.
    """
    cells = df.select(F.explode(_cell_entries(df, missing_kind)).alias("cell")).where(F.col("cell.kind").isNotNull())
    return (
        cells.groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def missing_cells(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """One row per missing cell: the row's id columns and the column name."""
    flagged = _cell_entries(df, lambda c, t: F.when(is_missing(c, t), F.lit("x")))
    exploded = df.select(*id_columns, F.explode(flagged).alias("cell")).where(F.col("cell.kind").isNotNull())
    return exploded.select(
        *id_columns, F.col("cell.column_name").alias("column_name")
    )


def duplicate_rows(df: DataFrame, key: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Groups of rows sharing ``key`` with at least two members, and their size.

    Pass the columns that identify a copy; with all columns, NULLs and NaNs
    compare equal, as in any Spark grouping.
    """
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )
